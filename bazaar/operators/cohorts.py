"""How well buyers are kept: what each month's new buyers order later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.tables import load_tables


def buyer_cohorts(order_headers: DataFrame) -> DataFrame:
    """One row per month of first order and number of months since, if any buyer of that cohort ordered then.

    Orders are folded to one row per buyer and month first, so a large buyer costs no more than the months
    in which they ordered, and nothing needs a distinct count. Orders without a buyer don't count.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    monthly = (order_headers.filter("buyer_id IS NOT NULL").groupBy("buyer_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_cents").alias("spent_cents")))
    since = monthly.withColumn("first", F.min("month").over(Window.partitionBy("buyer_id")))
    rows = (since.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("orders").alias("orders"), F.sum("spent_cents").alias("spent_cents")))
    # Every buyer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return rows.select(cohort.alias("cohort"), "months_since", size.alias("cohort_size"), "active_buyers", "orders", "spent_cents")


def buyer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_cohorts(load_tables(spark, root).order_headers)


# Reference SQL (DuckDB, tables as views) for the tests
BUYER_COHORTS_SQL = """
WITH o AS (SELECT buyer_id, total_cents, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m FROM order_headers WHERE buyer_id IS NOT NULL),
f AS (SELECT buyer_id, min(m) AS first FROM o GROUP BY 1),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(f.first, '%Y-%m') AS cohort, CAST(date_diff('month', f.first, o.m) AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT o.buyer_id) AS active_buyers, count(*) AS orders, CAST(sum(o.total_cents) AS BIGINT) AS spent_cents
FROM o JOIN f ON f.buyer_id = o.buyer_id JOIN s ON s.first = f.first GROUP BY 1, 2, 3
"""
