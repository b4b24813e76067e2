"""Buyer-side order reads: history pages, summaries, recent lines, latest orders, review status.

Lines meet their headers through an equi-join on order id, which is never
skewed (an order has a handful of lines). Per-buyer lists are bounded (`top_n`);
"newest order per pair" is a `max_by` aggregate, which combines map-side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.sellers import line_total
from bazaar.plans.ranking import top_n
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables


def headers_with_buyer(order_headers: DataFrame) -> DataFrame:
    return (order_headers.filter(F.col("buyer_id").isNotNull())
            .select(F.col("id").alias("order_id"), "buyer_id", "created_at"))


def purchase_summary(members: DataFrame, order_headers: DataFrame) -> DataFrame:
    per_buyer = (order_headers.filter(F.col("buyer_id").isNotNull())
                 .groupBy(F.col("buyer_id").alias("user_id"))
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.sum("total_cents").cast("long").alias("total_spent_cents"),
                      F.max("created_at").alias("last_order_at")))
    return (members.select(F.col("id").alias("user_id"))
            .join(per_buyer, "user_id", "left")
            .select("user_id", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("total_spent_cents", F.lit(0)).cast("long").alias("total_spent_cents"),
                    "last_order_at"))


def recent_line_items(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                      limit: int = 20) -> DataFrame:
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    lines = (order_items.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity",
                                "unit_price_cents")
             .join(headers_with_buyer(order_headers), "order_id")
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id"))
    latest = top_n(lines, ["buyer_id"], [F.col("created_at").desc(), F.col("order_id").desc(),
                                         F.col("line_id").desc()], limit)
    return latest.select("buyer_id", "position", "line_id", "order_id", "created_at", "product_id",
                         "product_name", "quantity", "unit_price_cents", line_total())


def _latest_order_per(order_headers: DataFrame, order_items: DataFrame, other: str) -> DataFrame:
    lines = order_items.select("order_id", other)
    if other == "seller_id":
        lines = lines.filter(F.col("seller_id").isNotNull())
    pairs = lines.join(headers_with_buyer(order_headers), "order_id")
    newest = F.max(F.struct("created_at", "order_id")).alias("m")
    return (pairs.groupBy("buyer_id", other).agg(newest)
            .select("buyer_id", other, F.col("m.order_id").alias("order_id"),
                    F.col("m.created_at").alias("created_at")))


def latest_order_with_product(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    return _latest_order_per(order_headers, order_items, "product_id")


def latest_order_with_seller(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    return _latest_order_per(order_headers, order_items, "seller_id")


def _first_review(reviews: DataFrame, subject_col: str, id_name: str, rating_name: str) -> DataFrame:
    first = F.min(F.struct("id", "rating")).alias("r")
    return (reviews.groupBy("user_id", subject_col).agg(first)
            .select(F.col("user_id").alias("buyer_id"), subject_col,
                    F.col("r.id").alias(id_name), F.col("r.rating").alias(rating_name)))


def order_review_status(order_headers: DataFrame, order_items: DataFrame, product_review: DataFrame,
                        seller_review: DataFrame) -> DataFrame:
    lines = (order_items.select(F.col("id").alias("line_id"), "order_id", "product_id", "seller_id")
             .join(headers_with_buyer(order_headers).drop("created_at"), "order_id"))
    pr = _first_review(product_review, "product_id", "product_review_id", "product_rating")
    sr = _first_review(seller_review, "seller_id", "seller_review_id", "seller_rating")
    return (lines.join(pr, ["buyer_id", "product_id"], "left")
            .join(sr, ["buyer_id", "seller_id"], "left")
            .select("line_id", "order_id", "buyer_id", "product_id", "seller_id", "product_review_id",
                    "product_rating", "seller_review_id", "seller_rating"))


@dataclass(frozen=True)
class PurchaseFilter:
    """Filters of the buyer's purchase history. `end` includes the whole end day."""

    item_query: str | None = None
    seller: str | None = None
    start: dt.date | None = None
    end: dt.date | None = None


PURCHASE_RUNS = {
    "a": PurchaseFilter(),
    "b": PurchaseFilter(item_query="lamp", seller="ri", end=dt.date(2022, 12, 31)),
}


def matching_lines(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                   members: DataFrame, flt: PurchaseFilter) -> DataFrame:
    """Lines of orders with a buyer, filtered line by line (product name, seller, dates).

    Orders come last, so that the lines of an order lie together afterwards.
    """
    lines = (order_items
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id")
             .join(members.select(F.col("id").alias("seller_id"), F.col("full_name").alias("seller_name")),
                   "seller_id", "left")
             .join(headers_with_buyer(order_headers), "order_id"))
    if flt.item_query is not None:
        lines = lines.filter(F.col("product_name").ilike(f"%{flt.item_query}%"))
    if flt.seller is not None:
        text = flt.seller.strip()
        if text.lstrip("-").isdigit():
            lines = lines.filter(F.col("seller_id") == int(text))
        else:
            lines = lines.filter(F.col("seller_name").ilike(f"%{text}%"))
    if flt.start is not None:
        lines = lines.filter(F.col("created_at") >= F.lit(dt.datetime.combine(flt.start, dt.time(), dt.timezone.utc)))
    if flt.end is not None:
        end = dt.datetime.combine(flt.end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        lines = lines.filter(F.col("created_at") < F.lit(end))
    return lines


def purchase_history(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                     members: DataFrame, flt: PurchaseFilter, limit: int = 20) -> DataFrame:
    """Each buyer's newest `limit` orders with matching lines nested inside."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    lines = matching_lines(order_headers, order_items, products, members, flt)
    line = F.struct(F.col("id").alias("line_id"), "product_id", "product_name", "seller_id", "seller_name",
                    "quantity", "unit_price_cents", line_total(), "fulfilled_at")
    # Lines are nested where they met their order, so they move once more only, as part of an order on the page.
    per_order = lines.groupBy("buyer_id", "order_id").agg(
        F.first("created_at").alias("created_at"), F.count(F.lit(1)).alias("item_count"),
        F.bool_and(F.col("fulfilled_at").isNotNull()).alias("all_fulfilled"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    # As a list, a repeated order id doesn't take up several places on the page.
    totals = order_headers.groupBy(F.col("id").alias("order_id")).agg(F.collect_list(F.struct("total_cents")).alias("_totals"))
    page = top_n(per_order.join(totals, "order_id"), ["buyer_id"], [F.col("created_at").desc(), F.col("order_id").desc()], limit)
    return page.withColumn("_total", F.explode("_totals")).select(
        "buyer_id", "position", "order_id", "created_at", "_total.total_cents", "item_count", "all_fulfilled", "lines")


def purchase_page_counts(members: DataFrame, order_headers: DataFrame, order_items: DataFrame,
                         products: DataFrame, flt: PurchaseFilter, per_page: int = 10) -> DataFrame:
    lines = matching_lines(order_headers, order_items, products, members, flt)
    counts = lines.groupBy(F.col("buyer_id").alias("user_id")).agg(
        F.countDistinct("order_id").alias("order_count"))
    n = F.coalesce(F.col("order_count"), F.lit(0)).cast("long")
    return (members.select(F.col("id").alias("user_id")).join(counts, "user_id", "left")
            .select("user_id", n.alias("order_count"),
                    F.greatest(F.lit(1), F.ceil(n / per_page)).cast("long").alias("pages")))


def reassign_self_orders(order_headers: DataFrame, order_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Self lines (buyer = seller) with the best-stocked other seller of the product.

    Only the buyer is excluded, so the two best stock rows per product always
    contain the answer: the join fans out to at most two candidates per line.
    """
    self_lines = (order_items.select(F.col("id").alias("line_id"), "order_id", "product_id", "seller_id")
                  .join(headers_with_buyer(order_headers).drop("created_at"), "order_id")
                  .filter(F.col("seller_id") == F.col("buyer_id")))
    # A repeated (seller, product) pair competes with its largest quantity, so the
    # two candidates per product are two distinct sellers.
    stocked = (inventory.filter(F.col("quantity") > 0)
               .groupBy("product_id", F.col("user_id").alias("cand"))
               .agg(F.max("quantity").alias("stock")))
    best_two = top_n(stocked, ["product_id"], [F.col("stock").desc(), F.col("cand")], 2, "_rank")
    cands = self_lines.join(best_two, "product_id", "left")
    pick = F.min(F.when(F.col("cand") != F.col("buyer_id"), F.struct(F.col("_rank"), F.col("cand"))))
    chosen = cands.groupBy("line_id", "order_id", "buyer_id", "product_id", "seller_id").agg(pick.alias("c"))
    return chosen.select("line_id", "order_id", "buyer_id", "product_id",
                         F.col("seller_id").alias("old_seller_id"), F.col("c.cand").alias("new_seller_id"))


def reassigned_order_items(order_items: DataFrame, moves: DataFrame) -> DataFrame:
    """order_items with seller_id replaced on the self lines (NULL when no other seller has stock)."""
    m = moves.select(F.col("line_id").alias("id"), "new_seller_id", F.lit(True).alias("_moved"))
    out = order_items.join(m, "id", "left")
    return out.select("id", "order_id", "product_id",
                      F.when(F.col("_moved"), F.col("new_seller_id")).otherwise(F.col("seller_id"))
                      .alias("seller_id"), "quantity", "unit_price_cents", "fulfilled_at")


def order_detail(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                 members: DataFrame) -> DataFrame:
    """Every order with its nullable buyer and its lines with product and seller names.

    The total is the sum of the line totals, or the header's total when that sum is
    0 (as for an order without lines). Orders without lines are kept.
    """
    names = members.select(F.col("id").alias("seller_id"), F.col("full_name").alias("seller_name"))
    lines = (order_items
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id", "left")
             .join(names, "seller_id", "left"))
    line = F.struct(F.col("id").alias("line_id"), "product_id", "product_name", "seller_id", "seller_name",
                    "quantity", "unit_price_cents", line_total(), "fulfilled_at")
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.sum(F.col("quantity").cast("long") * F.col("unit_price_cents")).alias("_lines_total"))
    buyers = members.select(F.col("id").alias("buyer_id"), F.col("full_name").alias("buyer_name"))
    total = F.coalesce(F.nullif(F.col("_lines_total"), F.lit(0)), F.col("total_cents")).cast("long")
    return (order_headers.withColumnRenamed("id", "order_id").join(per_order, "order_id", "left")
            .join(buyers, "buyer_id", "left")
            .select("order_id", "created_at", "buyer_id", "buyer_name", "fulfilled",
                    F.col("total_cents").alias("header_total_cents"), total.alias("total_cents"),
                    F.coalesce(F.col("lines"), F.array().cast(per_order.schema["lines"].dataType)).alias("lines")))


# Jobs over a folder of tables --------------------------------------------------------------

def purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return purchase_summary(t.members, t.order_headers)


def recent_line_items_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return recent_line_items(t.order_headers, t.order_items, t.products, 20)


def latest_order_with_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return latest_order_with_product(t.order_headers, t.order_items)


def latest_order_with_seller_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return latest_order_with_seller(t.order_headers, t.order_items)


def order_review_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_review_status(t.order_headers, t.order_items, t.product_review, t.seller_review)


def purchase_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    runs = [purchase_history(t.order_headers, t.order_items, t.products, t.members, flt)
            .select(F.lit(name).alias("run"), "*") for name, flt in PURCHASE_RUNS.items()]
    return runs[0].unionByName(runs[1])


def purchase_page_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    runs = [purchase_page_counts(t.members, t.order_headers, t.order_items, t.products, flt)
            .select(F.lit(name).alias("run"), "*") for name, flt in PURCHASE_RUNS.items()]
    return runs[0].unionByName(runs[1])


def order_detail_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return order_detail(t.order_headers, t.order_items, t.products, t.members)


def reassign_self_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Move self-bought lines to another seller; publish the new order_items and the moves."""
    t = load_tables(spark, root)
    moves = reassign_self_orders(t.order_headers, t.order_items, t.inventory)
    out = publish_tables(spark, {"moves": moves, "order_items": reassigned_order_items(t.order_items, moves)})
    return out["moves"]


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

PURCHASE_SUMMARY_SQL = """
SELECT m.id AS user_id, count(o.id) AS order_count, CAST(coalesce(sum(o.total_cents), 0) AS BIGINT) AS total_spent_cents,
       max(o.created_at) AS last_order_at
FROM members m LEFT JOIN order_headers o ON o.buyer_id = m.id GROUP BY 1
"""

RECENT_LINE_ITEMS_SQL = """
WITH l AS (
  SELECT o.buyer_id, i.id AS line_id, i.order_id, o.created_at, i.product_id, p.name AS product_name, i.quantity,
         i.unit_price_cents, CAST(i.quantity AS BIGINT) * i.unit_price_cents AS line_total_cents,
         row_number() OVER (PARTITION BY o.buyer_id ORDER BY o.created_at DESC, i.order_id DESC, i.id DESC) AS position
  FROM order_items i JOIN order_headers o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
  WHERE o.buyer_id IS NOT NULL
)
SELECT buyer_id, position, line_id, order_id, created_at, product_id, product_name, quantity, unit_price_cents,
       line_total_cents FROM l WHERE position <= 20
"""

LATEST_ORDER_WITH_PRODUCT_SQL = """
SELECT buyer_id, product_id, arg_max(o.id, (o.created_at, o.id)) AS order_id, max(o.created_at) AS created_at
FROM order_items i JOIN order_headers o ON o.id = i.order_id WHERE o.buyer_id IS NOT NULL GROUP BY 1, 2
"""

LATEST_ORDER_WITH_SELLER_SQL = """
SELECT buyer_id, seller_id, arg_max(o.id, (o.created_at, o.id)) AS order_id, max(o.created_at) AS created_at
FROM order_items i JOIN order_headers o ON o.id = i.order_id
WHERE o.buyer_id IS NOT NULL AND i.seller_id IS NOT NULL GROUP BY 1, 2
"""

ORDER_REVIEW_STATUS_SQL = """
WITH pr AS (SELECT user_id, product_id, min(id) AS id FROM product_review GROUP BY 1, 2),
     sr AS (SELECT user_id, seller_id, min(id) AS id FROM seller_review GROUP BY 1, 2)
SELECT i.id AS line_id, i.order_id, o.buyer_id, i.product_id, i.seller_id,
       pr.id AS product_review_id, p2.rating AS product_rating, sr.id AS seller_review_id, s2.rating AS seller_rating
FROM order_items i JOIN order_headers o ON o.id = i.order_id
LEFT JOIN pr ON pr.user_id = o.buyer_id AND pr.product_id = i.product_id
LEFT JOIN product_review p2 ON p2.id = pr.id
LEFT JOIN sr ON sr.user_id = o.buyer_id AND sr.seller_id = i.seller_id
LEFT JOIN seller_review s2 ON s2.id = sr.id
WHERE o.buyer_id IS NOT NULL
"""

REASSIGN_SELF_ORDERS_SQL = """
WITH self AS (
  SELECT i.id AS line_id, i.order_id, o.buyer_id, i.product_id, i.seller_id
  FROM order_items i JOIN order_headers o ON o.id = i.order_id
  WHERE i.seller_id = o.buyer_id
), cand AS (
  SELECT s.line_id, v.user_id,
         row_number() OVER (PARTITION BY s.line_id ORDER BY v.quantity DESC, v.user_id) AS rk
  FROM self s JOIN inventory v ON v.product_id = s.product_id AND v.user_id <> s.buyer_id AND v.quantity > 0
)
SELECT s.line_id, s.order_id, s.buyer_id, s.product_id, s.seller_id AS old_seller_id, c.user_id AS new_seller_id
FROM self s LEFT JOIN cand c ON c.line_id = s.line_id AND c.rk = 1
"""

PURCHASE_PAGE_COUNTS_SQL = """
WITH lines AS (
  SELECT o.buyer_id, i.order_id, o.created_at, p.name AS product_name, m.full_name AS seller_name
  FROM order_items i JOIN order_headers o ON o.id = i.order_id
  LEFT JOIN products p ON p.id = i.product_id
  LEFT JOIN members m ON m.id = i.seller_id
  WHERE o.buyer_id IS NOT NULL
), runs AS (
  SELECT 'a' AS run, buyer_id, order_id FROM lines
  UNION ALL
  SELECT 'b', buyer_id, order_id FROM lines
  WHERE product_name ILIKE '%lamp%' AND seller_name ILIKE '%ri%' AND created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
), c AS (SELECT run, buyer_id, count(DISTINCT order_id) AS n FROM runs GROUP BY 1, 2)
SELECT r.run, m.id AS user_id, coalesce(c.n, 0) AS order_count,
       CAST(greatest(1, ceil(coalesce(c.n, 0) / 10)) AS BIGINT) AS pages
FROM members m CROSS JOIN (VALUES ('a'), ('b')) r(run) LEFT JOIN c ON c.run = r.run AND c.buyer_id = m.id
"""
