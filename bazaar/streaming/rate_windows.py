"""Hourly request counts per action over the streaming request log.

Late requests count in the window of their own timestamp: the watermark allows 7
days of lateness and bounds the state. Counts are emitted in update mode, so a
window reopened by a late request is simply re-emitted with its new totals.
Distinct users per window come from a second query that keeps one row per
(hour, action, user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_folder
from bazaar.streaming.source import (LATENESS, REQUEST_FILES, batch_writer, latest_per_key, request_stream,
                                     request_log, run_available, state_partitions, without_copies)

WINDOW = "1 hour"


def count_request_windows(spark: SparkSession, folder: str, work: str, glob: str = REQUEST_FILES,
                          files_per_trigger: int | None = 1) -> None:
    stream = request_stream(spark, folder, glob, files_per_trigger)
    counts = (without_copies(stream, LATENESS).groupBy(F.window("ts", WINDOW).alias("w"), "action")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("w.start").alias("window_start"), "action", "requests"))
    users = (stream.filter(F.col("user_id").isNotNull())
             .withColumn("hour", F.date_trunc("hour", "ts"))
             .withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["hour", "action", "user_id"])
             .groupBy(F.window("ts", WINDOW).alias("w"), "action").agg(F.count(F.lit(1)).alias("distinct_users"))
             .select(F.col("w.start").alias("window_start"), "action", "distinct_users"))
    with state_partitions(spark):
        q1 = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/requests"))
              .option("checkpointLocation", f"{work}/_checkpoints/requests").trigger(availableNow=True).start())
        q2 = (users.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/users"))
              .option("checkpointLocation", f"{work}/_checkpoints/users").trigger(availableNow=True).start())
    run_available(q1)
    run_available(q2)


def window_counts(spark: SparkSession, work: str) -> DataFrame:
    requests = latest_per_key(spark, f"{work}/requests", ["window_start", "action"])
    users = latest_per_key(spark, f"{work}/users", ["window_start", "action"])
    return (requests.join(users, ["window_start", "action"], "left")
            .select("window_start", "action", F.col("requests").cast("long").alias("requests"),
                    F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users")))


def request_rate_windows_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_folder(spark, "request-windows")
    folder, glob = request_log(spark, root)
    count_request_windows(spark, folder, work, glob, files_per_trigger=None)
    return window_counts(spark, work)
