"""Approximate seller reach and order-value quantiles.

Both aggregate with bounded sketches that merge map-side: DataSketches HLL for
distinct buyers and products per seller (it keeps exact coupon lists while a
seller's set is small, so small counts come out exact), and percentile_approx (a
quantile summary with rank error 1/accuracy) for line values per month. Line
counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.tables import load_tables

# HLL sketch size 2^14 buckets: relative standard error about 0.8%, so 99% of
# estimates fall within about 2.1%.
REACH_LG_K = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_seller_reach(order_items: DataFrame, order_headers: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    lines = (order_items.filter(F.col("seller_id").isNotNull()).select("seller_id", "order_id", "product_id")
             .join(order_headers.select(F.col("id").alias("order_id"), "buyer_id"), "order_id", "left"))
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", lg_k)).alias("buyers_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("products_est"))


def order_value_quantiles(order_items: DataFrame, order_headers: DataFrame,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = (order_items.select("order_id", (F.col("quantity").cast("long") * F.col("unit_price_cents"))
                                .alias("value"))
             .join(order_headers.select(F.col("id").alias("order_id"),
                                        F.date_format("created_at", "yyyy-MM").alias("month")), "order_id"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("month", "lines", F.col("q")[0].cast("long").alias("p50_cents"),
                    F.col("q")[1].cast("long").alias("p90_cents"), F.col("q")[2].cast("long").alias("p99_cents")))


def approx_seller_reach_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return approx_seller_reach(t.order_items, t.order_headers)


def order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_value_quantiles(t.order_items, t.order_headers)
