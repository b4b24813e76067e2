"""A stored summary of every product's sales, buyers and ratings, kept current from new rows alone.

The summary holds sums, a latest time and a sketch of the buyers. All of them merge, so a refresh adds the
summary of a month's new rows to the stored one and never reads older rows again. Each version of it names
the month in the rows that its refresh changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_folder
from bazaar.sources.snapshots import current_version, publish_tables, read_current
from bazaar.tables import load_tables

FIRST_MONTH = "2023-12"  # the first refresh takes everything up to the end of this month
BUYERS_LG_K = 14         # sketch of 2^14 buckets: relative standard error about 0.8%
SUMS = ("lines", "units", "revenue_cents", "reviews", "rating_sum")


def product_arrivals(order_headers: DataFrame, order_items: DataFrame, product_review: DataFrame, first_month: str = FIRST_MONTH) -> DataFrame:
    """Order lines and product reviews as rows of the summary, each with the month in which it arrived.

    A line arrives with its order, so lines of missing orders never do.
    """
    orders = order_headers.select(F.col("id").alias("order_id"), "buyer_id", "created_at")
    month = lambda column: F.greatest(F.date_format(column, "yyyy-MM"), F.lit(first_month)).alias("month")
    whole = lambda value: value.cast("long")
    lines = order_items.join(orders, "order_id").select(
        month("created_at"), "product_id", F.lit(1).alias("lines"), whole(F.col("quantity")).alias("units"),
        (whole(F.col("quantity")) * F.col("unit_price_cents")).alias("revenue_cents"), F.lit(0).alias("reviews"), F.lit(0).alias("rating_sum"),
        F.col("created_at").alias("last_sold_at"), "buyer_id")
    reviews = product_review.select(month("created_at"), "product_id", *[F.lit(0).alias(name) for name in SUMS[:3]], F.lit(1).alias("reviews"),
                                    F.col("rating").alias("rating_sum"), F.lit(None).cast("timestamp").alias("last_sold_at"), F.lit(None).cast("long").alias("buyer_id"))
    return lines.unionByName(reviews)


def _by_product(rows: DataFrame, buyers: Column) -> DataFrame:
    return rows.groupBy("product_id").agg(*[F.sum(name).alias(name) for name in SUMS], F.max("last_sold_at").alias("last_sold_at"), buyers.alias("buyers"))


def refresh_summary(spark: SparkSession, new_rows: DataFrame, month: str, target: str) -> DataFrame:
    """Add a month's rows to the summary stored below `target`, publish its next version, and return the products that changed."""
    summary = _by_product(new_rows, F.hll_sketch_agg("buyer_id", BUYERS_LG_K)).withColumn("month", F.lit(month))
    if current_version(spark, target) is not None:
        old, new = read_current(spark, target, "summary").alias("old"), summary.alias("new")
        either = lambda name, both: F.coalesce(both(F.col(f"old.{name}"), F.col(f"new.{name}")), f"old.{name}", f"new.{name}").alias(name)
        summary = old.join(new, F.col("old.product_id") == F.col("new.product_id"), "full_outer").select(
            F.coalesce("old.product_id", "new.product_id").alias("product_id"), *[either(name, lambda a, b: a + b) for name in SUMS],
            F.greatest("old.last_sold_at", "new.last_sold_at").alias("last_sold_at"), either("buyers", F.hll_union), "new.month")
    return publish_tables(spark, {"summary": summary}, target)["summary"].filter("month IS NOT NULL")


def displayed(summary: DataFrame) -> DataFrame:
    return summary.select("month", "product_id", "lines", "units", "revenue_cents", "last_sold_at", "reviews",
                          F.when(F.col("reviews") > 0, F.col("rating_sum") / F.col("reviews")).alias("avg_rating"),
                          F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("long").alias("buyers_est"))


def refresh_product_summaries_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the summary month by month from the tables' history; one row for each refresh and product with news."""
    t = load_tables(spark, root)
    arrivals, target = scratch_folder(spark, "arrivals"), target or scratch_folder(spark, "product-summaries")
    rows = product_arrivals(t.order_headers, t.order_items, t.product_review)
    # Filed by month once, so that each refresh opens its own month's files only.
    rows.write.partitionBy("month").parquet(arrivals)
    filed = spark.read.schema(rows.schema).parquet(arrivals)
    out = None
    for month in sorted(row.month for row in filed.select("month").distinct().collect()):
        news = displayed(refresh_summary(spark, filed.filter(F.col("month") == month).drop("month"), month, target))
        out = news if out is None else out.unionByName(news)
    return out if out is not None else displayed(_by_product(rows, F.hll_sketch_agg("buyer_id", BUYERS_LG_K)).withColumn("month", F.lit(None).cast("string")))


# Reference SQL (DuckDB, tables as views) for the tests: the same from scratch, with exact buyer counts ------------

PRODUCT_SUMMARIES_SQL = """
WITH a AS (
  SELECT greatest(strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m'), '2023-12') AS month, i.product_id, i.quantity AS units,
         i.quantity * i.unit_price_cents AS revenue, o.created_at AS sold_at, o.buyer_id, NULL AS rating
  FROM order_items i JOIN order_headers o ON o.id = i.order_id
  UNION ALL
  SELECT greatest(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m'), '2023-12'), product_id, NULL, NULL, NULL, NULL, rating FROM product_review
), m AS (SELECT DISTINCT month, product_id FROM a)
SELECT m.month, m.product_id, count(a.units) AS lines, CAST(coalesce(sum(a.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(a.revenue), 0) AS BIGINT) AS revenue_cents, max(a.sold_at) AS last_sold_at, count(a.rating) AS reviews,
       avg(a.rating) AS avg_rating, count(DISTINCT a.buyer_id) AS buyers
FROM m JOIN a ON a.product_id = m.product_id AND a.month <= m.month GROUP BY 1, 2
"""
