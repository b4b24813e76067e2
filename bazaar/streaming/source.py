"""The request log as a stream, and the shared pieces of the streaming jobs.

Requests are read with the declared schema from the files of a folder, a bounded
number of files or bytes per micro-batch. A micro-batch has a fixed cost of many
seconds, so a log of many small files is read by bytes. Redelivered copies share a seq and are dropped
however late they arrive; the seqs seen so far are kept in the checkpoint. Only
the hourly counts use a watermark, which gives up on copies after 7 days.

Jobs whose result depends on the order of requests keep the requests themselves.
Each micro-batch works out its keys anew from all their stored requests, so the
result doesn't depend on how the log is split or on the order of arrival.

Results of stateful queries are written per micro-batch to `<out>/batch_id=N`,
overwriting that folder: a batch replayed after a failure rewrites the same
folder, so each batch's rows land exactly once. Readers take the newest row per
key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from bazaar.schemas import REQUESTS
from bazaar.sources.snapshots import _fs
from bazaar.tables import table_path

LATENESS = "7 days"
REQUEST_FILES = "requests*.parquet"
BATCH_BYTES = 1 << 30


def request_stream(spark: SparkSession, folder: str, glob: str = REQUEST_FILES,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """New request files; without `files_per_trigger`, a micro-batch takes as many as hold BATCH_BYTES."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(REQUESTS).option("pathGlobFilter", glob).option(*limit).parquet(folder)


def request_log(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of the `requests` table below `root`, which is one file or a folder of part files."""
    path = table_path(root, "requests")
    fs, located = _fs(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(located).isDirectory() else (root, "requests.parquet")


def without_copies(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """One row per seq; with `lateness`, copies that arrive later than that may count again."""
    if lateness is None:
        return stream.dropDuplicates(["seq"])
    return stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])


def recompute_touched(work: str, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame]):
    """foreachBatch sink: store the batch's requests, then apply `compute` to all stored requests of its keys.

    The rows go to the batch's own folder below `<work>/updates`; the newest batch of a key replaces earlier ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{work}/requests/batch_id={batch_id}")
        schema = StructType([*REQUESTS.fields, StructField("batch_id", LongType())])
        stored = spark.read.schema(schema).parquet(f"{work}/requests").filter(F.col("batch_id") <= batch_id)
        touched = stored.filter(F.col("batch_id") == batch_id).select(*keys).distinct()
        history = stored.join(touched, list(keys), "left_semi").select(*REQUESTS.fieldNames())
        compute(history).write.mode("overwrite").parquet(f"{work}/updates/batch_id={batch_id}")
    return write


def batch_writer(out: str):
    """foreachBatch sink: each micro-batch overwrites its own folder, so replays are idempotent."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start stateful queries with about two state partitions per core.

    A stateful query keeps one state store per shuffle partition and fixes that
    number in its checkpoint on the first run (restarts reuse it), so it is set
    from the cluster's parallelism rather than left at a batch-oriented default.
    The session's own setting is restored once the queries have started.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with trigger(availableNow=True); surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_per_key(spark: SparkSession, out: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The newest row per key over all batch folders written by `batch_writer`."""
    df = spark.read.parquet(out)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r", "batch_id")
