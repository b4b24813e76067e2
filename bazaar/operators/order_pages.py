"""Any page of a buyer's order history or a seller's incoming orders, for many requests at once.

Each member's orders are numbered by time in one pass, together with the time limits of the page
requests: the number of orders before both limits says how many there are and which numbers the
page holds. The page then joins on member and number. So a request costs its own few orders, not
all orders of a member, however many that member has and however many ask for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import parse_filter_time
from bazaar.plans.ranking import running_totals
from bazaar.session import checkpoint_root
from bazaar.sources.requests import requests_for
from bazaar.tables import load_tables

PER_PAGE = 5
HISTORY_FROM = "2020-07-01T06:30"


def _moment(time: Column, side: int, number: Column) -> Column:
    """Sorts limits before (0) or after (2) the orders (1) of the same moment."""
    return F.struct(time.alias("time"), F.lit(side).alias("side"), number.alias("number"))


def order_pages(wanted: DataFrame, order_headers: DataFrame, order_items: DataFrame, products: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """One row per order on each page, newest first, with its matching lines.

    `wanted` has a unique seq, view ('buyer' or 'seller'), member_id, page (from 1), and the times `since`
    and `until`, null for no limit. A buyer's orders were created before `until`, a seller's until then or
    at that time. Lines match if they are the buyer's, or sold by the seller, and their product exists.
    A buyer who asks for a page beyond the last gets the last one; a seller gets nothing.
    """
    checkpoint_root(wanted.sparkSession)
    first, last = F.lit("0001-01-01").cast("timestamp"), F.lit("9999-12-31").cast("timestamp")
    asked = wanted.filter("member_id IS NOT NULL").withColumn("since", F.coalesce("since", first)).withColumn("until", F.coalesce("until", last)).checkpoint()
    members = asked.select("view", "member_id").distinct()
    who = lambda view, column: members.filter(F.col("view") == view).select(F.col("member_id").alias(column))
    headers = order_headers.select(F.col("id").alias("order_id"), "buyer_id", "created_at", "total_cents")
    sold = order_items.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    line = F.struct(F.col("id").alias("line_id"), "product_id", "product_name", "quantity", "unit_price_cents", "fulfilled_at")
    view = lambda name, member: [F.lit(name).alias("view"), F.col(member).alias("member_id"), "order_id"]
    bought = headers.join(who("buyer", "buyer_id"), "buyer_id", "left_semi").select(*view("buyer", "buyer_id"), "created_at")
    bought = bought.join(sold.select("order_id"), "order_id", "left_semi")
    handled = (sold.join(who("seller", "seller_id"), "seller_id", "left_semi").select(*view("seller", "seller_id")).distinct()
               .join(headers.select("order_id", "created_at"), "order_id"))
    key = F.concat_ws(":", "view", "member_id").alias("key")
    orders = bought.unionByName(handled).select(key, _moment(F.col("created_at"), 1, F.col("order_id")).alias("at"), F.lit(1).alias("one"), F.lit("order").alias("kind"))

    number = F.col("seq")
    until = F.when(F.col("view") == "buyer", _moment(F.col("until"), 0, number)).otherwise(_moment(F.col("until"), 2, number))
    limits = (asked.select(key, _moment(F.col("since"), 0, number).alias("at"), F.lit(0).alias("one"), F.lit("since").alias("kind"))
              .unionByName(asked.select(key, until.alias("at"), F.lit(0).alias("one"), F.lit("until").alias("kind"))))
    counted = running_totals(orders.unionByName(limits), "key", "at", "one").checkpoint()

    before = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("_prefix")))
    range_of = counted.filter("kind <> 'order'").groupBy(F.col("at.number").alias("seq")).agg(before("since").alias("older"), before("until").alias("newest"))
    pages = F.ceil(F.greatest(F.col("newest") - F.col("older"), F.lit(0)) / per_page)
    served = (asked.join(range_of, "seq").withColumn("page_count", pages)
              .withColumn("page", F.when(F.col("view") == "buyer", F.least("page", "page_count")).otherwise(F.col("page")).cast("long"))
              .filter("page BETWEEN 1 AND page_count")
              .select("seq", "view", "member_id", "page", "page_count", "older", "newest", key, F.explode(F.sequence(F.lit(1), F.lit(per_page))).alias("position"))
              .withColumn("_prefix", F.col("newest") - (F.col("page") - 1) * per_page - F.col("position") + 1).filter("_prefix > older"))
    numbered = counted.filter("kind = 'order'").select("key", "_prefix", F.col("at.number").alias("order_id"))
    placed = served.join(numbered, ["key", "_prefix"]).drop("key", "_prefix", "older", "newest").checkpoint()

    # Lines are nested once for each order that is on some page.
    shown = placed.select("view", "member_id", "order_id").distinct()
    matching = F.when(F.col("view") == "buyer", True).otherwise(F.col("seller_id") == F.col("member_id"))
    nested = (shown.join(sold, "order_id").filter(matching).groupBy("view", "member_id", "order_id")
              .agg(F.sort_array(F.collect_list(line)).alias("lines"), F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity").cast("long")).alias("units")))
    return (placed.join(nested, ["view", "member_id", "order_id"]).join(headers.select("order_id", "created_at", "total_cents"), "order_id")
            .select("seq", "view", "member_id", "page", "page_count", "position", "order_id", "created_at", "total_cents",
                    F.when(F.col("view") == "buyer", F.col("n")).otherwise(F.col("units")).alias("item_count"), "lines"))


def logged_page_requests(requests: DataFrame, since: str = HISTORY_FROM) -> DataFrame:
    """Buyers look at their history when they check out, sellers at their orders when they fulfil a line; both leaf through three pages."""
    r = requests_for(requests, ["checkout", "fulfill_line"], ["user_id", "seller_id"])
    buyer = F.col("action") == "checkout"
    return r.select("seq", F.when(buyer, "buyer").otherwise("seller").alias("view"), F.when(buyer, F.col("user_id")).otherwise(F.col("seller_id")).alias("member_id"),
                    (F.col("seq") % 3 + 1).alias("page"), F.lit(parse_filter_time(since)).alias("since"), F.col("ts").alias("until"))


def serve_order_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Order pages for the members who check out or fulfil lines in the request log."""
    t = load_tables(spark, root)
    return order_pages(logged_page_requests(t.requests), t.order_headers, t.order_items, t.products)


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

SERVE_ORDER_PAGES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, CASE action WHEN 'checkout' THEN 'buyer' ELSE 'seller' END AS view,
         CASE action WHEN 'checkout' THEN user_id ELSE seller_id END AS member_id, seq % 3 + 1 AS wanted
  FROM requests WHERE action IN ('checkout', 'fulfill_line')
), l AS (
  SELECT i.*, p.name AS product_name, o.buyer_id, o.created_at, o.total_cents
  FROM order_items i JOIN products p ON p.id = i.product_id JOIN order_headers o ON o.id = i.order_id
), m AS (
  SELECT r.seq, r.view, r.member_id, r.wanted, l.order_id, l.created_at, l.total_cents,
         count(*) AS n, CAST(sum(l.quantity) AS BIGINT) AS units,
         list({'line_id': l.id, 'product_id': l.product_id, 'product_name': l.product_name, 'quantity': l.quantity,
               'unit_price_cents': l.unit_price_cents, 'fulfilled_at': l.fulfilled_at} ORDER BY l.id) AS lines
  FROM r JOIN l ON (r.view = 'buyer' AND l.buyer_id = r.member_id AND l.created_at < r.ts)
                OR (r.view = 'seller' AND l.seller_id = r.member_id AND l.created_at <= r.ts)
  WHERE l.created_at >= TIMESTAMPTZ '2020-07-01 06:30:00+00' GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY created_at DESC, order_id DESC) AS place,
         CAST(ceil(count(*) OVER (PARTITION BY seq) / 5) AS BIGINT) AS page_count
  FROM m
), p AS (SELECT *, CASE view WHEN 'buyer' THEN least(wanted, page_count) ELSE wanted END AS page FROM n)
SELECT seq, view, member_id, page, page_count, (place - 1) % 5 + 1 AS position, order_id, created_at, total_cents,
       CASE view WHEN 'buyer' THEN n ELSE units END AS item_count, lines
FROM p WHERE (place - 1) // 5 + 1 = page
"""
