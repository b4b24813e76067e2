"""Helpfulness vote clicks applied continuously, with per-review vote counts.

Each micro-batch stores its clicks and toggles anew, in seq order and from the stored
vote on, every (voter, review) pair that it touches. The result is that of the batch
operator for any split of the log. The final table is the stored votes with the
touched pairs replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.review_writes import VOTE_ACTIONS, apply_votes
from bazaar.session import scratch_folder
from bazaar.streaming.source import REQUEST_FILES, latest_per_key, recompute_touched, request_log, request_stream, run_available
from bazaar.tables import load_tables

PAIR = ["user_id", "review_id", "subject"]


def known_reviews(product_review: DataFrame, seller_review: DataFrame) -> DataFrame:
    return (product_review.select(F.col("id").alias("review_id"), F.lit("product").alias("subject"))
            .unionByName(seller_review.select(F.col("id").alias("review_id"), F.lit("seller").alias("subject"))))


def run_vote_stream(spark: SparkSession, folder: str, review_votes: DataFrame, product_review: DataFrame,
                    seller_review: DataFrame, members: DataFrame, work: str, glob: str = REQUEST_FILES,
                    files_per_trigger: int | None = 1) -> None:
    def updates(history: DataFrame) -> DataFrame:
        """Current vote of every pair with an accepted click; 0 where it was taken back."""
        voted = apply_votes(history, review_votes, product_review, seller_review, members)
        pairs = voted.clicks.filter("status = 'accepted'").select(*PAIR).distinct()
        return pairs.join(voted.review_votes, PAIR, "left").select(*PAIR, F.coalesce("vote_value", F.lit(0)).alias("vote_value"), "created_at")

    clicks = request_stream(spark, folder, glob, files_per_trigger).filter(F.col("action").isin(*VOTE_ACTIONS))
    query = (clicks.writeStream.foreachBatch(recompute_touched(work, ["user_id", "review_id"], updates))
             .option("checkpointLocation", f"{work}/_checkpoints/votes").trigger(availableNow=True).start())
    run_available(query)


def streamed_vote_table(spark: SparkSession, work: str, review_votes: DataFrame) -> DataFrame:
    touched = latest_per_key(spark, f"{work}/updates", PAIR)
    untouched = review_votes.dropDuplicates(PAIR).join(touched.select(*PAIR), PAIR, "left_anti")
    return untouched.select(*PAIR, "vote_value", "created_at").unionByName(
        touched.filter(F.col("vote_value") != 0).select(*PAIR, "vote_value", "created_at"))


def review_vote_counts(votes: DataFrame, product_review: DataFrame, seller_review: DataFrame) -> DataFrame:
    tallies = votes.groupBy("subject", "review_id").agg(
        F.count_if(F.col("vote_value") == 1).alias("up"), F.count_if(F.col("vote_value") == -1).alias("down"))
    up = F.coalesce("up", F.lit(0)).cast("long")
    down = F.coalesce("down", F.lit(0)).cast("long")
    return (known_reviews(product_review, seller_review).join(tallies, ["subject", "review_id"], "left")
            .select("subject", "review_id", up.alias("upvotes"), down.alias("downvotes"),
                    (up - down).alias("helpful_score")))


def vote_stream_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    work = scratch_folder(spark, "vote-stream")
    folder, glob = request_log(spark, root)
    run_vote_stream(spark, folder, t.review_votes, t.product_review, t.seller_review, t.members, work, glob, files_per_trigger=None)
    return review_vote_counts(streamed_vote_table(spark, work, t.review_votes), t.product_review, t.seller_review)
