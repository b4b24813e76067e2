"""Catalog reads: listing with ratings, featured and dearest products, search, sorting, lookup.

Ratings are aggregated per product *before* they meet the product table, so the
join sees one row per product. Bounded lists (featured, top k) are cut with a
TakeOrderedAndProject first; only their ids travel to the review aggregate, as a
broadcast whose size is bounded by the limit itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.text import strip
from bazaar.plans.ranking import global_positions
from bazaar.tables import load_tables

SORT_OPTIONS = ("price_high", "price_low", "az", "za", "rating", "available_only", "availability", "bogus")
SEARCH_QUERIES = ("oak", "A_B", "100%", "  ")
PAGE_SIZE = 50


def product_ratings(product_review: DataFrame) -> DataFrame:
    """Mean rating per product id (every review row counts)."""
    return product_review.groupBy("product_id").agg(F.avg("rating").alias("avg_rating"))


def _with_rating(products: DataFrame, product_review: DataFrame, bounded: int | None = None) -> DataFrame:
    reviews = product_review
    if bounded is not None:
        ids = products.select(F.col("id").alias("product_id"))
        reviews = reviews.join(ids, "product_id", "left_semi")
    ratings = product_ratings(reviews)
    return products.join(ratings, products.id == ratings.product_id, "left").drop("product_id")


def available_products(products: DataFrame) -> DataFrame:
    """Listed products: available is true (false and NULL are both hidden)."""
    return products.filter(F.col("available"))


def catalog_with_rating(products: DataFrame, product_review: DataFrame) -> DataFrame:
    listed = available_products(products)
    return _with_rating(listed, product_review).select("id", "name", "price", "available", "avg_rating")


def featured_products(products: DataFrame, product_review: DataFrame, limit: int = 50) -> DataFrame:
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    first = available_products(products).orderBy("id").limit(limit)
    rated = _with_rating(first, product_review, bounded=limit)
    # At most `limit` rows: a global window is safe here.
    return rated.select(F.row_number().over(Window.orderBy("id")).alias("position"),
                        "id", "name", "price", "avg_rating")


def top_k_expensive(products: DataFrame, product_review: DataFrame, k: int = 5) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col("price").desc(), F.col("id").asc()]
    dearest = available_products(products).orderBy(*order).limit(k)
    rated = _with_rating(dearest, product_review, bounded=k)
    return rated.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                        "id", "name", "price", "avg_rating")


def search_products(products: DataFrame, product_review: DataFrame,
                    queries: Sequence[str] = SEARCH_QUERIES) -> DataFrame:
    """Literal, case-insensitive substring search, one scan for all queries."""
    qs = F.array(*[F.struct(F.lit(q).alias("q"), F.lower(strip(F.lit(q))).alias("needle")) for q in queries])
    name = F.lower(F.col("name"))
    hits = F.filter(qs, lambda x: (x["needle"] != "") & (F.instr(name, x["needle"]) > 0))
    matched = (available_products(products)
               .select("id", "name", "price", "available", F.explode(hits).alias("m"))
               .select(F.col("m.q").alias("q"), "id", "name", "price", "available"))
    ratings = product_ratings(product_review)
    return (matched.join(ratings, matched.id == ratings.product_id, "left")
            .select("q", "id", "name", "price", "available", "avg_rating"))


def sort_catalog(products: DataFrame, product_review: DataFrame,
                 sorts: Sequence[str] = SORT_OPTIONS, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every available product once per sort option, with its position and page.

    All options share one range-partitioned sort: each row carries its option's
    key in a numeric, an ascending-text or a descending-text slot.
    """
    rated = _with_rating(available_products(products), product_review)
    opts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("s")) for i, s in enumerate(sorts)])
    price = F.col("price").cast("double")
    lname = F.lower(F.col("name"))
    s = F.col("opt.s")
    num = (F.when(s == "price_low", price)
           .when(s == "rating", -F.col("avg_rating"))
           .when(s.isin("az", "za", "availability", "available_only"), F.lit(None).cast("double"))
           .otherwise(-price))
    up = F.when(s.isin("az", "availability"), lname)
    down = F.when(s == "za", lname)
    keyed = rated.select(F.explode(opts).alias("opt"), "id", "name", "price", "avg_rating",
                         num.alias("_num"), up.alias("_up"), down.alias("_down"))
    ranked = global_positions(keyed, [F.col("opt.i"), F.col("_num").asc_nulls_last(), F.col("_up"),
                                      F.col("_down").desc(), F.col("id")], "_g")
    starts = ranked.groupBy(F.col("opt.i").alias("_i")).agg(F.min("_g").alias("_start"))
    out = ranked.join(F.broadcast(starts), F.col("opt.i") == F.col("_i"))
    position = (F.col("_g") - F.col("_start") + 1).cast("long")
    return out.select(F.col("opt.s").alias("sort"), "id", position.alias("position"),
                      (F.floor((position - 1) / page_size) + 1).cast("long").alias("page"),
                      "name", "price", "avg_rating")


def lookup_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct requested product id, with `found` and the product's fields."""
    wanted = keys.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    p = products.select(F.col("id").alias("product_id"), "name", "price", "available")
    return (wanted.join(p, "product_id", "left")
            .select("product_id", F.col("name").isNotNull().alias("found"), "name", "price", "available"))


# Jobs over a folder of tables --------------------------------------------------------------

def catalog_with_rating_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return catalog_with_rating(t.products, t.product_review)


def featured_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return featured_products(t.products, t.product_review, 50)


def top_k_expensive_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return top_k_expensive(t.products, t.product_review, 5)


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return search_products(t.products, t.product_review)


def sort_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sort_catalog(t.products, t.product_review)


def lookup_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lookup_products(t.products, t.requests)


# Reference SQL (DuckDB, tables as views) for the tests --------------------------------------

CATALOG_WITH_RATING_SQL = """
SELECT p.id, p.name, p.price, p.available, r.avg_rating
FROM products p
LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating FROM product_review GROUP BY 1) r ON r.product_id = p.id
WHERE p.available
"""

FEATURED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY p.id) AS position, p.id, p.name, p.price, r.avg_rating
FROM (SELECT * FROM products WHERE available ORDER BY id LIMIT 50) p
LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating FROM product_review GROUP BY 1) r ON r.product_id = p.id
"""

TOP_K_EXPENSIVE_SQL = """
SELECT row_number() OVER (ORDER BY p.price DESC, p.id) AS position, p.id, p.name, p.price, r.avg_rating
FROM (SELECT * FROM products WHERE available ORDER BY price DESC, id LIMIT 5) p
LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating FROM product_review GROUP BY 1) r ON r.product_id = p.id
"""

SEARCH_PRODUCTS_SQL = """
WITH q(q) AS (VALUES ('oak'), ('A_B'), ('100%'), ('  '))
SELECT q.q, p.id, p.name, p.price, p.available, r.avg_rating
FROM products p
JOIN q ON trim(q.q) <> '' AND strpos(lower(p.name), lower(trim(q.q))) > 0
LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating FROM product_review GROUP BY 1) r ON r.product_id = p.id
WHERE p.available
"""

SORT_CATALOG_SQL = """
WITH rated AS (
  SELECT p.id, p.name, p.price, r.avg_rating
  FROM products p
  LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating FROM product_review GROUP BY 1) r ON r.product_id = p.id
  WHERE p.available
), s(sort) AS (VALUES ('price_high'), ('price_low'), ('az'), ('za'), ('rating'), ('available_only'),
                      ('availability'), ('bogus')),
ranked AS (
  SELECT s.sort, rated.*, row_number() OVER (PARTITION BY s.sort ORDER BY
    CASE WHEN s.sort = 'price_low' THEN price END ASC,
    CASE WHEN s.sort IN ('az', 'availability') THEN lower(name) END ASC,
    CASE WHEN s.sort = 'za' THEN lower(name) END DESC,
    CASE WHEN s.sort = 'rating' THEN avg_rating END DESC NULLS LAST,
    CASE WHEN s.sort NOT IN ('price_low', 'az', 'availability', 'za', 'rating', 'available_only')
         THEN price END DESC,
    id) AS position
  FROM rated, s
)
SELECT sort, id, position, (position - 1) // 50 + 1 AS page, name, price, avg_rating FROM ranked
"""

LOOKUP_PRODUCTS_SQL = """
SELECT k.product_id, p.id IS NOT NULL AS found, p.name, p.price, p.available
FROM (SELECT DISTINCT product_id FROM requests WHERE product_id IS NOT NULL) k
LEFT JOIN products p ON p.id = k.product_id
"""
