"""Headerless CSV export and typed CSV load of the marketplace tables.

Format: comma-separated UTF-8 in declared column order; values that need it are
double-quoted with quotes doubled; NULL is an empty unquoted field and the empty
string a quoted empty field; timestamps 'yyyy-MM-dd HH:mm:ss' plus a fraction
when it is non-zero (UTC); booleans true/false; decimals with two places;
integer arrays as '{1,2}'.

The load reads with the declared schema (never inferred). A record with the
wrong field count or an unparsable field is quarantined with its file and
reason; the loaded tables are published only when every table loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from bazaar.schemas import SCHEMAS
from bazaar.session import scratch_folder
from bazaar.sources.snapshots import publish_version
from bazaar.tables import TABLE_NAMES, load_tables

CORRUPT = "_corrupt_record"
ARRAY_PATTERN = r"^\{(-?\d+(,-?\d+)*)?\}$"
# NULL must stay apart from the empty string: a marker that no exported value can hold.
_NULL_MARKER = "\u0000"

WRITE_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "nullValue": "", "emptyValue": '""', "lineSep": "\n"}
READ_OPTIONS = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": _NULL_MARKER, "emptyValue": "",
                "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def _timestamp_text(c):
    micros = F.unix_micros(c) % 1_000_000
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                                          F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit(""))))


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns in text form where the CSV writer's own rendering differs from the format."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = _timestamp_text(c)
        elif isinstance(f.dataType, ArrayType):
            c = F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(c, ","), F.lit("}")))
        out.append(c.alias(f.name))
    return df.select(*out)


def export_tables_csv(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write every table to target/<name>/ and report rows written."""
    t = load_tables(spark, root)
    counts = []
    for name in TABLE_NAMES:
        df = t[name]
        csv_ready(df).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(f"{target}/{name}")
        counts.append(df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"),
                                                                             "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _read_schema(name: str) -> StructType:
    fields = [StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType, True)
              for f in SCHEMAS[name].fields]
    return StructType(fields + [StructField(CORRUPT, StringType(), True)])


def read_table_csv(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows with the declared schema, rejected records with file and reason)."""
    raw = (spark.read.schema(_read_schema(name)).options(**READ_OPTIONS).csv(path)
           .withColumn("_file", F.input_file_name()))
    checks = [F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record"))]
    parsed = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            checks.append(F.when(c.isNotNull() & ~c.rlike(ARRAY_PATTERN), F.lit(f"bad array in {f.name}")))
            body = F.regexp_replace(c, r"^\{|\}$", "")
            c = F.when(c.isNotNull(), F.when(body == "", F.array().cast(f.dataType))
                       .otherwise(F.split(body, ",").cast(f.dataType)))
        parsed.append(c.alias(f.name))
    reason = F.coalesce(*checks)
    # Materialise the parsed records once: Spark will not answer a query that reads
    # only the corrupt-record column straight from the files.
    tagged = raw.withColumn("_reason", reason).checkpoint(eager=True)
    loaded = tagged.filter(F.col("_reason").isNull()).select(*parsed)
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_file").alias("file"), F.col("_reason").alias("reason"),
        F.col(CORRUPT).alias("record"))
    return loaded, rejected


def load_marketplace_csv(spark: SparkSession, source: str, target_root: str, label: str,
                         quarantine: str) -> DataFrame:
    """Load source/<name>/ for every table; quarantine rejects; publish when all tables load."""
    loaded, report = {}, []
    for name in TABLE_NAMES:
        good, bad = read_table_csv(spark, f"{source}/{name}", name)
        bad.write.mode("append").parquet(quarantine)
        loaded[name] = good
        n_good, n_bad = good.count(), bad.count()
        report.append((name, n_good + n_bad, n_good, n_bad))
    publish_version(spark, loaded, target_root, label)
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_loaded long, rows_rejected long")


# Jobs over a folder of tables --------------------------------------------------------------

def export_tables_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_tables_csv(spark, root, scratch_folder(spark, "csv-export"))


def load_marketplace_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: export the tables, then load the export as a new published version."""
    export = scratch_folder(spark, "csv-export")
    export_tables_csv(spark, root, export).collect()
    return load_marketplace_csv(spark, export, scratch_folder(spark, "csv-loaded"), "1",
                                scratch_folder(spark, "csv-quarantine"))
