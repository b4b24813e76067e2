"""Versioned table sets: write every table under a new version, publish the version
with a marker only after all tables are complete, and read versions back.

Each publishing attempt writes into its own folder below the version
(`v=<label>/attempt-<id>/<table>`); the attempt that completes drops the marker
file into its folder. A version with a marked attempt is never written again, and
readers only see the marked attempt, so a run that dies half-way leaves nothing
visible and a rerun can publish the same label.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_folder
from bazaar.tables import TABLE_NAMES, load_tables

MARKER = "_PUBLISHED"
# Columns by which snapshots are searched for few rows. Files are sorted by the first one.
SEARCHED = {"members": ("id", "email"), "products": ("id", "name"), "order_headers": ("id", "buyer_id"), "order_items": ("order_id", "product_id"),
            "inventory": ("user_id", "product_id"), "product_review": ("product_id", "id"), "seller_review": ("seller_id", "id")}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_path(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/v={label}"


def published_attempt(spark: SparkSession, root: str, label: str) -> str | None:
    """Folder of the version's published attempt, or None while it is unpublished."""
    fs, pattern = _fs(spark, f"{version_path(root, label)}/attempt-*/{MARKER}")
    found = fs.globStatus(pattern)
    if not found:
        return None
    return str(found[0].getPath().getParent().toString())


def write_searchable(df: DataFrame, path: str, columns: Sequence[str], **options: str) -> None:
    """Write `df` so that a search for few values of one of `columns` skips most of it.

    Rows are sorted by the first column, whose values then lie close together. The others get Bloom filters, which
    tell for each row group that a value isn't there. A value that fills many rows spreads over several files: the
    other columns follow it in the order. `options` go to the Parquet writer.
    """
    blooms = {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns[1:]}
    df.repartitionByRange(*columns).sortWithinPartitions(*columns).write.options(**blooms, **options).parquet(path)


def publish_version(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, label: str,
                    searched: Mapping[str, Sequence[str]] | None = None) -> str:
    """Write each table to a fresh attempt folder of version `label`, then mark it published.

    Tables in `searched` are laid out for searches by the columns given there.
    """
    if published_attempt(spark, root, label) is not None:
        raise FileExistsError(f"version {label} is already published under {root}")
    attempt = f"{version_path(root, label)}/attempt-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        if searched and name in searched:
            write_searchable(df, f"{attempt}/{name}", searched[name])
        else:
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
    # The marker is an empty file, created only after every table's write has committed.
    fs, marker = _fs(spark, f"{attempt}/{MARKER}")
    fs.create(marker, False).close()
    return attempt


def is_published(spark: SparkSession, root: str, label: str) -> bool:
    return published_attempt(spark, root, label) is not None


def read_version(spark: SparkSession, root: str, label: str, name: str) -> DataFrame:
    attempt = published_attempt(spark, root, label)
    if attempt is None:
        raise FileNotFoundError(f"version {label} is not published under {root}")
    return spark.read.parquet(f"{attempt}/{name}")


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: true when a and b hold the same multiset of rows (NULLs equal)."""
    cols = a.columns
    ka = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    cond = [ka[c].eqNullSafe(kb[c]) for c in cols] + [ka["_n"] == kb["_n"]]
    unmatched = ka.join(kb, cond, "full_outer").filter(ka["_n"].isNull() | kb["_n"].isNull())
    return unmatched.agg((F.count(F.lit(1)) == 0).alias("same"))


def _comparable(df: DataFrame) -> DataFrame:
    """Array columns become text so that rows can be grouped and compared."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
                       for f in df.schema.fields])


def snapshot_tables(spark: SparkSession, source_root: str, target_root: str, label: str) -> DataFrame:
    """Store the twelve tables as version `label`, read them back and compare with the source."""
    t = load_tables(spark, source_root)
    publish_version(spark, {name: t[name] for name in TABLE_NAMES}, target_root, label, SEARCHED)
    report = []
    for name in TABLE_NAMES:
        back = read_version(spark, target_root, label, name)
        schema_same = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in t[name].schema]
        equal = same_rows(_comparable(t[name]), _comparable(back)).first()["same"]
        report.append((name, label, back.count(), bool(schema_same and equal)))
    return spark.createDataFrame(report, "table_name string, version string, rows long, same boolean")


def snapshot_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_tables(spark, root, scratch_folder(spark, "snapshots"), "1")


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest published version number under `root`, or None. Unfinished attempts don't count."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/v=*/attempt-*/{MARKER}")
    labels = [found.getPath().getParent().getParent().getName()[2:] for found in fs.globStatus(pattern) or []]
    return max((int(label) for label in labels if label.isdecimal()), default=None)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest version under `root`."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version is published under {root}")
    return read_version(spark, root, str(version), name)


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Publish a job's new tables (and its outcome report) as the next version under `root`; read them back.

    The new version replaces the one before for `read_current`. Without `root`, it goes to
    a fresh folder under the shared checkpoint folder.
    """
    if root is None:
        root = scratch_folder(spark, "published")
    label = str((current_version(spark, root) or 0) + 1)
    publish_version(spark, tables, root, label)
    return {name: read_version(spark, root, label, name) for name in tables}
