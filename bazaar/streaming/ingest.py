"""Request log ingestion: drop redelivered copies and file each request under its action.

Two queries share the stream. One writes each kept request once, partitioned by
action, through the file sink (its log in the checkpoint makes output exactly
once across restarts). The other keeps raw row counts per action in state, so the
summary can report how many copies were dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_folder
from bazaar.streaming.source import (REQUEST_FILES, batch_writer, latest_per_key, request_log, request_stream, run_available,
                                     state_partitions, without_copies)


def ingest_requests(spark: SparkSession, folder: str, work: str, glob: str = REQUEST_FILES,
                    files_per_trigger: int | None = 1) -> None:
    """Process every request file available now; rerunning with the same `work` resumes."""
    stream = request_stream(spark, folder, glob, files_per_trigger)
    with state_partitions(spark):
        kept = (without_copies(stream).writeStream.format("parquet").partitionBy("action")
                .option("path", f"{work}/by_action").option("checkpointLocation", f"{work}/_checkpoints/kept")
                .trigger(availableNow=True).start())
        raw = (stream.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
               .writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/raw_counts"))
               .option("checkpointLocation", f"{work}/_checkpoints/raw").trigger(availableNow=True).start())
    run_available(kept)
    run_available(raw)


def ingest_summary(spark: SparkSession, work: str) -> DataFrame:
    kept = spark.read.parquet(f"{work}/by_action")
    per_action = kept.groupBy("action").agg(F.countDistinct("seq").alias("requests"),
                                            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    raw = latest_per_key(spark, f"{work}/raw_counts", ["action"])
    return per_action.join(raw, "action").select(
        "action", "requests", (F.col("rows") - F.col("requests")).alias("copies_dropped"), "first_ts", "last_ts")


def request_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_folder(spark, "request-ingest")
    folder, glob = request_log(spark, root)
    ingest_requests(spark, folder, work, glob, files_per_trigger=None)
    return ingest_summary(spark, work)
