"""Balance requests applied continuously, with the same result for any split of the log.

Each micro-batch stores its balance requests and applies the batch ledger to all
stored requests of the members it touches, starting from their opening balance. A
request that arrives after later ones thus still takes effect in its own place.
Each batch writes its members' balances and accepted ledger entries, which replace
those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.ledger import apply_ledger, validate_amounts
from bazaar.plans.ids import assign_dense_ids, current_max
from bazaar.session import scratch_folder
from bazaar.sources.snapshots import publish_tables
from bazaar.streaming.source import REQUEST_FILES, recompute_touched, request_log, request_stream, run_available
from bazaar.tables import load_tables


def _updates(history: DataFrame, members: DataFrame, account_balance: DataFrame) -> DataFrame:
    """Summary and ledger entries of every member with requests in `history`."""
    checked = validate_amounts(history)
    known = checked.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    # The stored ledger only numbers new entries, which happens when they are read.
    outcomes = apply_ledger(known.filter("status = 'ok'"), members, account_balance, None).outcomes.select("seq", "balance_after", F.col("status").alias("outcome"))
    judged = known.join(outcomes, "seq", "left")
    applied = F.col("outcome") == "applied"
    summary = (judged.groupBy("user_id")
               .agg(F.max_by("balance_after", F.when(applied, F.col("seq"))).alias("balance"), F.count_if(applied).alias("applied"),
                    F.count_if(F.col("outcome") == "rejected").alias("rejected"), F.count_if(F.col("status") != "ok").alias("invalid"))
               .join(account_balance.select("user_id", "balance_cents"), "user_id", "left")
               .select(F.lit("summary").alias("kind"), "user_id", F.coalesce("balance", "balance_cents", F.lit(0)).cast("long").alias("balance_cents"),
                       "applied", "rejected", "invalid"))
    entries = judged.filter(applied).select(F.lit("entry").alias("kind"), "user_id", "seq", "ts", "delta_cents", "note")
    return summary.unionByName(entries, allowMissingColumns=True)


def run_ledger_stream(spark: SparkSession, folder: str, members: DataFrame, account_balance: DataFrame,
                      work: str, glob: str = REQUEST_FILES, files_per_trigger: int | None = 1) -> None:
    balance = request_stream(spark, folder, glob, files_per_trigger).filter(F.col("action") == "balance")
    query = (balance.writeStream.foreachBatch(recompute_touched(work, ["user_id"], lambda history: _updates(history, members, account_balance)))
             .option("checkpointLocation", f"{work}/_checkpoints/ledger").trigger(availableNow=True).start())
    run_available(query)


def _current(spark: SparkSession, work: str) -> DataFrame:
    """All rows of each member's newest batch."""
    rows = spark.read.parquet(f"{work}/updates")
    newest = rows.filter("kind = 'summary'").groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["user_id", "batch_id"], "left_semi")


def ledger_balances(spark: SparkSession, work: str, members: DataFrame, account_balance: DataFrame) -> DataFrame:
    summaries = _current(spark, work).filter(F.col("kind") == "summary")
    untouched = (account_balance.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
                 .join(summaries.select("user_id"), "user_id", "left_anti")
                 .select("user_id", "balance_cents", *[F.lit(0).cast("long").alias(c)
                                                       for c in ("applied", "rejected", "invalid")]))
    return summaries.select("user_id", "balance_cents", "applied", "rejected", "invalid").unionByName(untouched)


def appended_ledger(spark: SparkSession, work: str, balance_tx: DataFrame) -> DataFrame:
    """Accepted deltas as balance_tx rows, numbered after the stored ledger in seq order."""
    entries = _current(spark, work).filter(F.col("kind") == "entry")
    return assign_dense_ids(entries, [F.col("seq")], current_max(balance_tx, "id")).select(
        "id", "user_id", F.col("delta_cents").alias("amount_cents"), F.col("ts").alias("created_at"), "note")


def ledger_stream_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    work = scratch_folder(spark, "ledger-stream")
    folder, glob = request_log(spark, root)
    run_ledger_stream(spark, folder, t.members, t.account_balance, work, glob, files_per_trigger=None)
    return publish_tables(spark, {"balances": ledger_balances(spark, work, t.members, t.account_balance),
                                  "balance_tx_append": appended_ledger(spark, work, t.balance_tx)})["balances"]
