"""Seller-side reads: best sellers, top buyers, stock pages, incoming orders, dashboard.

Lines are aggregated per (seller, product) or (seller, buyer) before ranking, with
map-side partial aggregation, so the wholesale seller that owns a tenth of all
lines is folded down before any shuffle. Per-seller lists use `top_n`, whose
WindowGroupLimit keeps at most n rows per seller per map task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.ranking import positions_within, top_n
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables


def line_total(quantity="quantity", unit_price="unit_price_cents"):
    return (F.col(quantity).cast("long") * F.col(unit_price).cast("long")).alias("line_total_cents")


def seller_top_products(order_items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    sold = (order_items.filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("total_sold")))
    best = top_n(sold, ["seller_id"], [F.col("total_sold").desc(), F.col("product_id")], n)
    names = products.select(F.col("id").alias("product_id"), "name")
    return (best.join(names, "product_id", "left")
            .select("seller_id", "position", "product_id", "name", "total_sold"))


def seller_top_buyers(order_items: DataFrame, order_headers: DataFrame, members: DataFrame,
                      n: int = 10) -> DataFrame:
    lines = (order_items.filter(F.col("seller_id").isNotNull()).select("seller_id", "order_id")
             .join(order_headers.select(F.col("id").alias("order_id"), "buyer_id")
                   .filter(F.col("buyer_id").isNotNull()), "order_id"))
    per_pair = lines.groupBy("seller_id", "buyer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.countDistinct("order_id").alias("distinct_orders"))
    named = per_pair.join(members.select(F.col("id").alias("buyer_id"), F.col("full_name").alias("buyer_name")),
                          "buyer_id")
    best = top_n(named, ["seller_id"], [F.col("total_orders").desc(), F.col("buyer_id")], n)
    return best.select("seller_id", "position", "buyer_id", "buyer_name", "total_orders", "distinct_orders")


def inventory_page(inventory: DataFrame, products: DataFrame, per_page: int = 10) -> DataFrame:
    stock = inventory.join(
        products.select(F.col("id").alias("product_id"), "name", "price", "available"), "product_id")
    ranked = positions_within(stock, ["user_id"], [F.col("name"), F.col("product_id"), F.col("quantity")])
    counts = inventory.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi") \
        .groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / per_page).cast("long").alias("page_count"))
    return (ranked.join(counts, "user_id")
            .select(F.col("user_id").alias("seller_id"), "product_id", "position",
                    (F.floor((F.col("position") - 1) / per_page) + 1).cast("long").alias("page"),
                    "page_count", "name", "price",
                    F.coalesce(F.col("available"), F.lit(False)).alias("available"), "quantity"))


def seller_order_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    return (order_items.filter(F.col("seller_id").isNotNull())
            .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                  "product_id")
            .select("seller_id", "order_id", F.col("id").alias("line_id"), "product_id", "product_name",
                    "quantity", "unit_price_cents", line_total(), "fulfilled_at"))


@dataclass(frozen=True)
class SellerOrderFilter:
    """Filters of a seller's incoming-order page. `end` includes only its midnight."""

    item_query: str | None = None
    buyer_name: str | None = None
    start: dt.datetime | None = None
    end: dt.date | None = None


SELLER_ORDER_RUNS = {
    "a": SellerOrderFilter(),
    "b": SellerOrderFilter(item_query="lamp", buyer_name="ri", end=dt.date(2022, 12, 31)),
}

def seller_orders(order_items: DataFrame, order_headers: DataFrame, products: DataFrame,
                  members: DataFrame, flt: SellerOrderFilter, limit: int = 10) -> DataFrame:
    lines = (order_items.filter(F.col("seller_id").isNotNull())
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id")
             .join(order_headers.select(F.col("id").alias("order_id"), "buyer_id", "created_at",
                                        "total_cents", "fulfilled"), "order_id"))
    buyers = members.select(F.col("id").alias("buyer_id"), F.col("full_name").alias("buyer_name"),
                            F.col("address").alias("buyer_address"))
    if flt.item_query is not None:
        lines = lines.filter(F.col("product_name").ilike(f"%{flt.item_query}%"))
    if flt.buyer_name is not None:
        named = buyers.filter(F.col("buyer_name").ilike(f"%{flt.buyer_name}%")).select("buyer_id")
        lines = lines.join(named, "buyer_id", "left_semi")
    if flt.start is not None:
        lines = lines.filter(F.col("created_at") >= F.lit(flt.start))
    if flt.end is not None:
        midnight = dt.datetime.combine(flt.end, dt.time(), dt.timezone.utc)
        lines = lines.filter(F.col("created_at") <= F.lit(midnight))
    # Header columns are constant per order, so they group rather than aggregate.
    per_order = lines.groupBy("seller_id", "order_id", "created_at", "buyer_id", "total_cents", "fulfilled").agg(
        F.sum("quantity").cast("long").alias("item_count"),
        F.bool_and(F.col("fulfilled_at").isNotNull()).alias("lines_fulfilled"))
    counts = per_order.groupBy("seller_id").agg(F.count(F.lit(1)).alias("order_count"))
    page = top_n(per_order, ["seller_id"], [F.col("created_at").desc(), F.col("order_id").desc()], limit)
    # Lines are nested, and buyers named, only for the orders on the page.
    line = F.struct(F.col("id").alias("line_id"), "product_id", "product_name", "quantity",
                    "unit_price_cents", line_total(), "fulfilled_at")
    nested = (lines.join(page.select("seller_id", "order_id"), ["seller_id", "order_id"], "left_semi")
              .groupBy("seller_id", "order_id").agg(F.sort_array(F.collect_list(line)).alias("lines")))
    return (page.join(counts, "seller_id").join(nested, ["seller_id", "order_id"]).join(buyers, "buyer_id", "left")
            .select("seller_id", "position", "order_id", "created_at", "buyer_id", "buyer_name", "buyer_address",
                    "total_cents", "fulfilled", "item_count", "lines_fulfilled", "order_count", "lines"))


def seller_dashboard(order_items: DataFrame, order_headers: DataFrame, inventory: DataFrame,
                     seller_review: DataFrame) -> DataFrame:
    """One row per seller; each source is aggregated on its own, then unioned and summed once."""
    zero = F.lit(0).cast("long")
    lines = (order_items.filter(F.col("seller_id").isNotNull())
             .join(order_headers.select(F.col("id").alias("order_id"), "buyer_id"), "order_id", "left"))
    sales = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines_sold"), F.sum("quantity").cast("long").alias("units_sold"),
        F.sum(F.col("quantity").cast("long") * F.col("unit_price_cents")).alias("revenue_cents"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("buyer_id").alias("distinct_buyers"),
        F.count_if(F.col("fulfilled_at").isNull()).alias("open_lines"),
        zero.alias("listings"), zero.alias("units_in_stock"), zero.alias("review_count"),
        zero.alias("rating_sum"))
    stock = inventory.groupBy(F.col("user_id").alias("seller_id")).agg(
        zero.alias("lines_sold"), zero.alias("units_sold"), zero.alias("revenue_cents"),
        zero.alias("distinct_orders"), zero.alias("distinct_buyers"), zero.alias("open_lines"),
        F.count(F.lit(1)).alias("listings"), F.sum("quantity").cast("long").alias("units_in_stock"),
        zero.alias("review_count"), zero.alias("rating_sum"))
    reviews = seller_review.groupBy("seller_id").agg(
        zero.alias("lines_sold"), zero.alias("units_sold"), zero.alias("revenue_cents"),
        zero.alias("distinct_orders"), zero.alias("distinct_buyers"), zero.alias("open_lines"),
        zero.alias("listings"), zero.alias("units_in_stock"),
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").cast("long").alias("rating_sum"))
    cols = ["lines_sold", "units_sold", "revenue_cents", "distinct_orders", "distinct_buyers",
            "open_lines", "listings", "units_in_stock", "review_count", "rating_sum"]
    summed = sales.unionByName(stock).unionByName(reviews).groupBy("seller_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in cols])
    avg = F.when(F.col("review_count") > 0, F.col("rating_sum") / F.col("review_count"))
    return summed.select("seller_id", *cols[:-1], avg.cast("double").alias("avg_rating"))


# Jobs over a folder of tables --------------------------------------------------------------

def seller_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return seller_top_products(t.order_items, t.products)


def seller_top_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return seller_top_buyers(t.order_items, t.order_headers, t.members)


def inventory_page_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return inventory_page(t.inventory, t.products)


def seller_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return seller_order_lines(t.order_items, t.products)


def seller_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    runs = [seller_orders(t.order_items, t.order_headers, t.products, t.members, flt)
            .select(F.lit(name).alias("run"), "*") for name, flt in SELLER_ORDER_RUNS.items()]
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def seller_dashboard_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the seller summary and publish it as a new version of that table."""
    t = load_tables(spark, root)
    summary = seller_dashboard(t.order_items, t.order_headers, t.inventory, t.seller_review)
    return publish_tables(spark, {"seller_summary": summary}, target)["seller_summary"]


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

SELLER_TOP_PRODUCTS_SQL = """
WITH sold AS (
  SELECT seller_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_sold
  FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY total_sold DESC, product_id) AS position FROM sold
)
SELECT r.seller_id, r.position, r.product_id, p.name, r.total_sold
FROM ranked r LEFT JOIN products p ON p.id = r.product_id WHERE r.position <= 10
"""

SELLER_TOP_BUYERS_SQL = """
WITH pairs AS (
  SELECT i.seller_id, o.buyer_id, count(*) AS total_orders, count(DISTINCT i.order_id) AS distinct_orders
  FROM order_items i JOIN order_headers o ON o.id = i.order_id
  WHERE i.seller_id IS NOT NULL AND o.buyer_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT p.*, m.full_name AS buyer_name,
         row_number() OVER (PARTITION BY p.seller_id ORDER BY total_orders DESC, p.buyer_id) AS position
  FROM pairs p JOIN members m ON m.id = p.buyer_id
)
SELECT seller_id, position, buyer_id, buyer_name, total_orders, distinct_orders FROM ranked WHERE position <= 10
"""

INVENTORY_PAGE_SQL = """
WITH s AS (
  SELECT i.user_id AS seller_id, i.product_id, p.name, p.price, coalesce(p.available, false) AS available,
         i.quantity,
         row_number() OVER (PARTITION BY i.user_id ORDER BY p.name, i.product_id, i.quantity) AS position,
         count(*) OVER (PARTITION BY i.user_id) AS n
  FROM inventory i JOIN products p ON p.id = i.product_id
)
SELECT seller_id, product_id, position, (position - 1) // 10 + 1 AS page, CAST(ceil(n / 10) AS BIGINT) AS page_count,
       name, price, available, quantity FROM s
"""

SELLER_ORDER_LINES_SQL = """
SELECT i.seller_id, i.order_id, i.id AS line_id, i.product_id, p.name AS product_name, i.quantity,
       i.unit_price_cents, CAST(i.quantity AS BIGINT) * i.unit_price_cents AS line_total_cents, i.fulfilled_at
FROM order_items i JOIN products p ON p.id = i.product_id WHERE i.seller_id IS NOT NULL
"""

SELLER_DASHBOARD_SQL = """
WITH sellers AS (
  SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL
  UNION SELECT user_id FROM inventory UNION SELECT seller_id FROM seller_review
), sales AS (
  SELECT i.seller_id, count(*) AS lines_sold, sum(i.quantity) AS units_sold,
         sum(CAST(i.quantity AS BIGINT) * i.unit_price_cents) AS revenue_cents,
         count(DISTINCT i.order_id) AS distinct_orders, count(DISTINCT o.buyer_id) AS distinct_buyers,
         count(*) FILTER (WHERE i.fulfilled_at IS NULL) AS open_lines
  FROM order_items i LEFT JOIN order_headers o ON o.id = i.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1
), stock AS (
  SELECT user_id AS seller_id, count(*) AS listings, sum(quantity) AS units_in_stock FROM inventory GROUP BY 1
), rev AS (
  SELECT seller_id, count(*) AS review_count, avg(rating) AS avg_rating FROM seller_review GROUP BY 1
)
SELECT s.seller_id, coalesce(lines_sold, 0) AS lines_sold, CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(revenue_cents, 0) AS BIGINT) AS revenue_cents, coalesce(distinct_orders, 0) AS distinct_orders,
       coalesce(distinct_buyers, 0) AS distinct_buyers, coalesce(open_lines, 0) AS open_lines,
       coalesce(listings, 0) AS listings, CAST(coalesce(units_in_stock, 0) AS BIGINT) AS units_in_stock,
       coalesce(review_count, 0) AS review_count, avg_rating
FROM sellers s LEFT JOIN sales USING (seller_id) LEFT JOIN stock USING (seller_id) LEFT JOIN rev USING (seller_id)
"""
