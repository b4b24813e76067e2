"""Monthly statements for sellers, and an audit of stored totals against their details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables


def _value() -> Column:
    return F.col("quantity").cast("long") * F.col("unit_price_cents")


def seller_statements(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per seller and month with orders: sales, what is still open, new buyers, and revenue to date.

    Lines are first folded to one row per seller, order and month, then to one per buyer, so that a large
    seller's distinct orders and buyers are counted without a distinct aggregate. A buyer is new in the first
    month in which they buy from the seller.
    """
    orders = order_headers.select(F.col("id").alias("order_id"), "buyer_id", F.date_format("created_at", "yyyy-MM").alias("month"))
    open_value = F.when(F.col("fulfilled_at").isNull(), _value()).otherwise(0)
    sums = ["units", "revenue_cents", "open_cents"]
    per_order = (order_items.filter("seller_id IS NOT NULL").groupBy("seller_id", "order_id")
                 .agg(F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(_value()).alias("revenue_cents"), F.sum(open_value).alias("open_cents")))
    per_buyer = (per_order.join(orders, "order_id").groupBy("seller_id", "buyer_id", "month")
                 .agg(F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in sums]))
    first = F.min("month").over(Window.partitionBy("seller_id", "buyer_id"))
    named = F.col("buyer_id").isNotNull()
    # A buyer has at most one row a month here, and a seller too below: both windows stay small.
    monthly = (per_buyer.withColumn("_new", named & (F.col("month") == first)).groupBy("seller_id", "month")
               .agg(F.sum("orders").alias("orders"), *[F.sum(c).alias(c) for c in sums], F.count(F.when(named, 1)).alias("buyers"), F.count(F.when(F.col("_new"), 1)).alias("new_buyers")))
    to_date = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("seller_id", "month", "orders", *sums, "buyers", "new_buyers", F.sum("revenue_cents").over(to_date).alias("revenue_to_date_cents"))


def reconcile_totals(account_balance: DataFrame, balance_tx: DataFrame, order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every stored total that disagrees with its details: kind, id, the stored and the derived value.

    'balance' compares with the ledger, 'order_total' with the order's lines unless they add up to nothing, and
    'order_fulfilled' (1 or 0) with whether all lines are fulfilled. Lines of missing orders aren't judged.
    """
    def row(kind: str, key: str, stored, derived) -> list:
        return [F.lit(kind).alias("kind"), F.col(key).alias("id"), stored.cast("long").alias("stored"), derived.cast("long").alias("derived")]

    zero = F.lit(0)
    ledger = balance_tx.groupBy("user_id").agg(F.sum("amount_cents").alias("derived"))
    balances = account_balance.join(ledger, "user_id", "full").select(*row("balance", "user_id", F.coalesce("balance_cents", zero), F.coalesce("derived", zero)))
    lines = order_items.groupBy(F.col("order_id").alias("id")).agg(F.sum(_value()).alias("total"), F.bool_and(F.col("fulfilled_at").isNotNull()).alias("done"))
    orders = order_headers.join(lines, "id").select("id", F.explode(F.array(
        F.struct(F.lit("order_total").alias("kind"), F.col("total_cents").alias("stored"), F.when(F.col("total") == 0, F.col("total_cents")).otherwise(F.col("total")).alias("derived")),
        F.struct(F.lit("order_fulfilled").alias("kind"), F.col("fulfilled").cast("long").alias("stored"), F.col("done").cast("long").alias("derived")))).alias("x"))
    return balances.unionByName(orders.select("x.kind", "id", "x.stored", "x.derived")).filter("stored <> derived")


# Jobs over a folder of tables --------------------------------------------------------------

def seller_statements_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return seller_statements(t.order_items, t.order_headers)


def reconcile_totals_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Audit a table folder and publish the report below `target`."""
    t = load_tables(spark, root)
    return publish_tables(spark, {"audit": reconcile_totals(t.account_balance, t.balance_tx, t.order_headers, t.order_items)}, target)["audit"]


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

SELLER_STATEMENTS_SQL = """
WITH l AS (
  SELECT i.seller_id, strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, i.order_id, o.buyer_id, i.quantity,
         CAST(i.quantity AS BIGINT) * i.unit_price_cents AS v, i.fulfilled_at
  FROM order_items i JOIN order_headers o ON o.id = i.order_id WHERE i.seller_id IS NOT NULL
), f AS (SELECT seller_id, buyer_id, min(month) AS month FROM l WHERE buyer_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT seller_id, month, count(*) AS new_buyers FROM f GROUP BY 1, 2),
m AS (
  SELECT seller_id, month, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(v) AS BIGINT) AS revenue_cents,
         CAST(coalesce(sum(v) FILTER (fulfilled_at IS NULL), 0) AS BIGINT) AS open_cents, count(DISTINCT buyer_id) AS buyers
  FROM l GROUP BY 1, 2
)
SELECT m.*, coalesce(n.new_buyers, 0) AS new_buyers, CAST(sum(revenue_cents) OVER (PARTITION BY m.seller_id ORDER BY m.month) AS BIGINT) AS revenue_to_date_cents
FROM m LEFT JOIN n ON n.seller_id = m.seller_id AND n.month = m.month
"""

RECONCILE_TOTALS_SQL = """
WITH b AS (
  SELECT 'balance' AS kind, coalesce(a.user_id, x.user_id) AS id, coalesce(a.balance_cents, 0) AS stored, coalesce(x.s, 0) AS derived
  FROM account_balance a FULL JOIN (SELECT user_id, CAST(sum(amount_cents) AS BIGINT) AS s FROM balance_tx GROUP BY 1) x ON x.user_id = a.user_id
), l AS (
  SELECT order_id, CAST(sum(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS total, bool_and(fulfilled_at IS NOT NULL) AS done
  FROM order_items GROUP BY 1
)
SELECT * FROM b WHERE stored <> derived
UNION ALL SELECT 'order_total', o.id, o.total_cents, l.total FROM order_headers o JOIN l ON l.order_id = o.id WHERE l.total <> 0 AND l.total <> o.total_cents
UNION ALL SELECT 'order_fulfilled', o.id, CAST(o.fulfilled AS BIGINT), CAST(l.done AS BIGINT) FROM order_headers o JOIN l ON l.order_id = o.id WHERE l.done <> o.fulfilled
"""
