"""Wish lists: appending wish requests, and each member's list newest first with its age."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.ids import assign_dense_ids
from bazaar.plans.ranking import positions_within
from bazaar.sources.requests import requests_for
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class WishResult:
    outcomes: DataFrame   # seq, user_id, product_id, status, wish_id, time_added
    wishes: DataFrame     # the appended wish rows: id, uid, pid, time_added


def add_wishes(requests: DataFrame, products: DataFrame, members: DataFrame, first_id: int = 0) -> WishResult:
    r = requests_for(requests, "wish", ["user_id", "product_id"])
    ok = (r.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
          .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    numbered = assign_dense_ids(ok.select("seq"), [F.col("seq")], first_id, "wish_id")
    outcomes = r.join(numbered, "seq", "left").select(
        "seq", "user_id", "product_id",
        F.when(F.col("wish_id").isNotNull(), F.lit("added")).otherwise(F.lit("rejected")).alias("status"),
        "wish_id", F.when(F.col("wish_id").isNotNull(), F.col("ts")).alias("time_added"))
    wishes = outcomes.filter(F.col("status") == "added").select(
        F.col("wish_id").alias("id"), F.col("user_id").alias("uid"), F.col("product_id").alias("pid"), "time_added")
    return WishResult(outcomes, wishes)


def wishlist(requests: DataFrame, products: DataFrame, members: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    r = requests_for(requests, "wish", ["user_id", "product_id"])
    named = (r.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi")
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id"))
    ranked = positions_within(named, ["user_id"], [F.col("ts").desc(), F.col("seq").desc()])
    age = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("ts")) / 1_000_000)
    return ranked.select("user_id", "position", "seq", "product_id", "product_name",
                         F.col("ts").alias("added_at"), age.cast("long").alias("age_seconds"))


# Jobs over a folder of tables --------------------------------------------------------------

def add_wishes_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the log's wishes; publish the wish table and each request's outcome."""
    t = load_tables(spark, root)
    res = add_wishes(t.requests, t.products, t.members)
    out = publish_tables(spark, {"outcomes": res.outcomes, "wishes": res.wishes})
    return out["outcomes"]


def wishlist_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return wishlist(t.requests, t.products, t.members)


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

ADD_WISHES_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, user_id, product_id FROM requests WHERE action = 'wish'),
ok AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS wish_id FROM r
  WHERE user_id IN (SELECT id FROM members) AND product_id IN (SELECT id FROM products)
)
SELECT r.seq, r.user_id, r.product_id, CASE WHEN ok.wish_id IS NULL THEN 'rejected' ELSE 'added' END AS status,
       ok.wish_id, CASE WHEN ok.wish_id IS NOT NULL THEN r.ts END AS time_added
FROM r LEFT JOIN ok USING (seq)
"""

WISHLIST_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, user_id, product_id FROM requests WHERE action = 'wish')
SELECT r.user_id, row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts DESC, r.seq DESC) AS position, r.seq,
       r.product_id, p.name AS product_name, r.ts AS added_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(r.ts)) / 1000000) AS BIGINT) AS age_seconds
FROM r JOIN products p ON p.id = r.product_id WHERE r.user_id IN (SELECT id FROM members)
"""
