"""Fetching rows for a table of requested keys, with a `found` flag.

Each lookup is a left join from the distinct keys to the table, so every key gives
exactly one row; a table with repeated keys contributes its lowest-id row (stock
rows, which have no id, contribute their largest quantity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.review_writes import DELETE_ACTIONS, VOTE_ACTIONS
from bazaar.operators.wishes import add_wishes
from bazaar.tables import load_tables


def lookup_by_keys(keys: DataFrame, table: DataFrame, on: list[str], fields: list[str]) -> DataFrame:
    """One row per distinct non-null key of `keys`: the key, `found`, and `fields` of its match."""
    wanted = keys.select(*on).dropna().distinct()
    probe = table.select(*on, *fields, F.lit(True).alias("_found"))
    return (wanted.join(probe, on, "left")
            .select(*on, F.coalesce("_found", F.lit(False)).alias("found"), *fields))


def lookup_stock(inventory: DataFrame, keys: DataFrame) -> DataFrame:
    """Stock rows for (user_id, product_id) keys; a repeated pair reports its largest quantity."""
    stock = inventory.groupBy("user_id", "product_id").agg(F.max("quantity").alias("quantity"))
    return lookup_by_keys(keys, stock, ["user_id", "product_id"], ["quantity"])


def lookup_reviews(keys: DataFrame, product_review: DataFrame, seller_review: DataFrame) -> DataFrame:
    """Reviews for (subject, review_id) keys, the id read in the table its subject names."""
    reviews = (product_review.select(F.lit("product").alias("subject"), F.col("id").alias("review_id"), "user_id",
                                     F.col("product_id").alias("subject_id"), "rating", "body", "created_at",
                                     "updated_at")
               .unionByName(seller_review.select(F.lit("seller").alias("subject"), F.col("id").alias("review_id"),
                                                 "user_id", F.col("seller_id").alias("subject_id"), "rating", "body",
                                                 "created_at", "updated_at")))
    return lookup_by_keys(keys, reviews, ["subject", "review_id"],
                          ["user_id", "subject_id", "rating", "body", "created_at", "updated_at"])


def lookup_authored_reviews(keys: DataFrame, product_review: DataFrame, seller_review: DataFrame) -> DataFrame:
    """An author's review of a subject, for (user_id, subject, subject_id) keys; the lowest id when several exist."""
    fields = ["rating", "body", "created_at", "updated_at"]
    reviews = (product_review.select(F.lit("product").alias("subject"), "user_id", F.col("product_id").alias("subject_id"), "id", *fields)
               .unionByName(seller_review.select(F.lit("seller").alias("subject"), "user_id", F.col("seller_id").alias("subject_id"), "id", *fields)))
    on = ["user_id", "subject", "subject_id"]
    first = (reviews.groupBy(*on).agg(F.min(F.struct("id", *fields)).alias("r"))
             .select(*on, F.col("r.id").alias("review_id"), *[F.col(f"r.{f}").alias(f) for f in fields]))
    return lookup_by_keys(keys, first, on, ["review_id", *fields])


def lookup_wishes(keys: DataFrame, wishes: DataFrame) -> DataFrame:
    """Wish rows for `wish_id` keys."""
    named = wishes.select(F.col("id").alias("wish_id"), F.col("uid").alias("user_id"), F.col("pid").alias("product_id"), "time_added")
    return lookup_by_keys(keys, named, ["wish_id"], ["user_id", "product_id", "time_added"])


# Jobs over a folder of tables --------------------------------------------------------------

def lookup_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows named by set-stock and remove-listing requests."""
    t = load_tables(spark, root)
    keys = t.requests.filter(F.col("action").isin("set_stock", "remove_listing"))
    return lookup_stock(t.inventory, keys)


def lookup_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews named by vote and deletion requests, in the table each request's subject names."""
    t = load_tables(spark, root)
    subject = F.create_map(*[x for a, s in {**VOTE_ACTIONS, **DELETE_ACTIONS}.items() for x in (F.lit(a), F.lit(s))])
    keys = (t.requests.filter(F.col("action").isin(*VOTE_ACTIONS, *DELETE_ACTIONS))
            .select(subject[F.col("action")].alias("subject"), "review_id"))
    return lookup_reviews(keys, t.product_review, t.seller_review)


def lookup_authored_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored review, if any, for every (author, subject) named by a review submission."""
    t = load_tables(spark, root)
    asked = lambda action, subject, column: (t.requests.filter(F.col("action") == action)
                                             .select("user_id", F.lit(subject).alias("subject"), F.col(column).alias("subject_id")))
    keys = asked("review_product", "product", "product_id").unionByName(asked("review_seller", "seller", "seller_id"))
    return lookup_authored_reviews(keys, t.product_review, t.seller_review)


def lookup_wishes_job(spark: SparkSession, root: str) -> DataFrame:
    """The wish under every id that a wish request could have received; refused wishes leave the last ids unused."""
    t = load_tables(spark, root)
    asked = t.requests.filter(F.col("action") == "wish").select("seq").distinct().count()
    return lookup_wishes(spark.range(1, asked + 1).select(F.col("id").alias("wish_id")), add_wishes(t.requests, t.products, t.members).wishes)


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

LOOKUP_STOCK_SQL = """
WITH k AS (SELECT DISTINCT user_id, product_id FROM requests
           WHERE action IN ('set_stock', 'remove_listing') AND user_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT user_id, product_id, max(quantity) AS quantity FROM inventory GROUP BY 1, 2)
SELECT k.user_id, k.product_id, s.quantity IS NOT NULL AS found, s.quantity
FROM k LEFT JOIN s USING (user_id, product_id)
"""

LOOKUP_REVIEWS_SQL = """
WITH k AS (
  SELECT DISTINCT CASE WHEN action IN ('vote_product', 'delete_product_review') THEN 'product' ELSE 'seller' END
         AS subject, review_id
  FROM requests WHERE action IN ('vote_product', 'vote_seller', 'delete_product_review', 'delete_seller_review')
    AND review_id IS NOT NULL
), r AS (
  SELECT 'product' AS subject, id AS review_id, user_id, product_id AS subject_id, rating, body, created_at, updated_at
  FROM product_review
  UNION ALL
  SELECT 'seller', id, user_id, seller_id, rating, body, created_at, updated_at FROM seller_review
)
SELECT k.subject, k.review_id, r.user_id IS NOT NULL AS found, r.user_id, r.subject_id, r.rating, r.body,
       r.created_at, r.updated_at
FROM k LEFT JOIN r USING (subject, review_id)
"""

LOOKUP_AUTHORED_REVIEWS_SQL = """
WITH k AS (
  SELECT DISTINCT user_id, 'product' AS subject, product_id AS subject_id FROM requests WHERE action = 'review_product'
  UNION SELECT DISTINCT user_id, 'seller', seller_id FROM requests WHERE action = 'review_seller'
), r AS (
  SELECT 'product' AS subject, user_id, product_id AS subject_id, id, rating, body, created_at, updated_at FROM product_review
  UNION ALL SELECT 'seller', user_id, seller_id, id, rating, body, created_at, updated_at FROM seller_review
), f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY subject, user_id, subject_id ORDER BY id) = 1)
SELECT k.user_id, k.subject, k.subject_id, f.id IS NOT NULL AS found, f.id, f.rating, f.body, f.created_at, f.updated_at
FROM k LEFT JOIN f USING (user_id, subject, subject_id) WHERE k.user_id IS NOT NULL AND k.subject_id IS NOT NULL
"""

LOOKUP_WISHES_SQL = """
WITH w AS (SELECT DISTINCT seq, ts, user_id, product_id FROM requests WHERE action = 'wish'),
a AS (SELECT row_number() OVER (ORDER BY seq) AS wish_id, user_id, product_id, ts FROM w
      WHERE user_id IN (SELECT id FROM members) AND product_id IN (SELECT id FROM products)),
k AS (SELECT unnest(range(1, (SELECT count(DISTINCT seq) FROM w) + 1)) AS wish_id)
SELECT k.wish_id, a.user_id IS NOT NULL, a.user_id, a.product_id, a.ts FROM k LEFT JOIN a USING (wish_id)
"""
