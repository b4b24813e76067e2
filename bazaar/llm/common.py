"""What the text operators share: reading a table, and tables written between the steps of a job."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaar.session import scratch_folder
from bazaar.tables import table_path


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows no longer depends on the executors that computed
    `df`, and several readers share one computation.
    """
    spark, schema = df.sparkSession, df.schema
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


class TemporaryTables:
    """Tables written with `keep(df, purpose)` go when the job is done; those of `keep.result(...)` stay for the caller."""

    result = staticmethod(materialise)

    def __init__(self):
        self.paths: list[str] = []

    def __call__(self, df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_folder(df.sparkSession, purpose)
        self.paths.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[TemporaryTables]:
    """Keep tables below the shared checkpoint folder for the steps of one job, and delete them at its end."""
    tables = TemporaryTables()
    try:
        yield tables
    finally:
        for path in tables.paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once their plans are collected as garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share a doc_id but not a text. Rows equal in both have the same key."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def rows_by_key(docs: DataFrame, keys: DataFrame, how: str = "left_anti") -> DataFrame:
    """The rows of `docs` whose `row_key` isn't in the only column of `keys`, or is in it with 'left_semi'."""
    listed = keys.toDF("_listed_row").distinct()
    return docs.join(listed, row_key(docs) == listed["_listed_row"], how)


def text_column(docs: DataFrame, name: str = "text"):
    """The text, with null counting as empty."""
    return F.coalesce(docs[name], F.lit("")).alias("text")


def map_batches(df: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], dict[str, object] | None]) -> DataFrame:
    """Run `convert` on every Arrow batch; it returns the columns of `schema` as arrays or lists."""
    wanted = StructType.fromDDL(schema)
    arrow = to_arrow_schema(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := convert(batch)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, wanted)


def utf8_values(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A string column's values as UTF-8 bytes, null as empty."""
    return [value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist()]
