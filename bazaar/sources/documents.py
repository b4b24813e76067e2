"""Nested JSON documents: one per order with its lines, one per seller with reviews.

Documents are built with `to_json(struct(...))` inside Spark and written as JSON
lines; NULL fields are written as null, never dropped. Lines are folded into their
order with a per-order `collect_list` (an order has a handful of lines) and the
seller's five leading reviews come from the review feed's bounded top-n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.reviews import SELLER, review_feed
from bazaar.session import scratch_folder
from bazaar.tables import load_tables

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_utc(c: Column) -> Column:
    """ISO 8601 in UTC: '2024-03-01T12:00:00+00:00', with '.ffffff' when the fraction is non-zero."""
    micros = F.unix_micros(c) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00")))


def order_documents(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                    members: DataFrame) -> DataFrame:
    lines = (order_items
             .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                   "product_id", "left")
             .join(members.select(F.col("id").alias("seller_id"), F.col("full_name").alias("seller_name")),
                   "seller_id", "left"))
    item = F.struct(F.col("id").alias("line_id"), "product_id", "product_name", "quantity", "unit_price_cents",
                    (F.col("quantity").cast("long") * F.col("unit_price_cents")).alias("line_total_cents"),
                    F.col("fulfilled_at").isNotNull().alias("fulfilled"), "seller_id", "seller_name")
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"), F.count(F.lit(1)).alias("item_count"),
        F.bool_and(F.col("fulfilled_at").isNotNull()).alias("all_fulfilled"))
    items = F.transform(F.coalesce(F.col("_items"), F.array()), lambda x: F.struct(
        x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
        x["quantity"].alias("quantity"), x["unit_price_cents"].alias("unit_price_cents"),
        x["line_total_cents"].alias("line_total_cents"), x["fulfilled"].alias("fulfilled"),
        x["seller_id"].alias("seller_id"), x["seller_name"].alias("seller_name")))
    doc = F.struct(F.col("id").alias("order_id"), iso_utc(F.col("created_at")).alias("order_created_at"),
                   "total_cents", F.coalesce("item_count", F.lit(0)).alias("item_count"),
                   F.coalesce("all_fulfilled", F.lit(True)).alias("all_fulfilled"), "buyer_id",
                   items.alias("items"))
    return (order_headers.join(per_order.withColumnRenamed("order_id", "id"), "id", "left")
            .select(F.col("id").alias("order_id"), F.to_json(doc, JSON_OPTIONS).alias("doc")))


def seller_review_documents(members: DataFrame, seller_review: DataFrame, review_votes: DataFrame) -> DataFrame:
    summary = seller_review.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("average_rating"),
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    feed = review_feed(seller_review, review_votes, members, SELLER, sorts=["default"])
    review = F.struct(F.col("position"), F.struct(
        F.col("review_id").alias("id"), "rating", "body", iso_utc(F.col("created_at")).alias("created_at"),
        iso_utc(F.col("updated_at")).alias("updated_at"),
        F.struct(F.when(F.col("author_name").isNotNull(), F.col("author_id")).alias("id"),
                 F.col("author_name").alias("full_name")).alias("reviewer")).alias("r"))
    leading = feed.groupBy(F.col("seller_id").alias("user_id")).agg(F.sort_array(F.collect_list(review)).alias("_r"))
    doc = F.struct(
        F.struct(F.col("user_id").alias("id"), "full_name", "email").alias("user"),
        F.struct(F.coalesce("review_count", F.lit(0)).alias("review_count"), "average_rating",
                 iso_utc(F.col("first")).alias("first_review_at"),
                 iso_utc(F.col("last")).alias("last_review_at")).alias("summary"),
        F.transform(F.coalesce(F.col("_r"), F.array()), lambda x: x["r"]).alias("reviews"))
    return (members.select(F.col("id").alias("user_id"), "full_name", "email")
            .join(summary, "user_id", "left").join(leading, "user_id", "left")
            .select("user_id", F.to_json(doc, JSON_OPTIONS).alias("doc")))


def write_documents(docs: DataFrame, path: str, key: str, key_path: str) -> DataFrame:
    """Write JSON lines, each document on its own line, and return them as written: `key`, found at `key_path`, and `doc`."""
    docs.select("doc").write.mode("errorifexists").text(path)
    written = docs.sparkSession.read.text(path)
    return written.select(F.get_json_object("value", key_path).cast("long").alias(key), F.col("value").alias("doc"))


# Jobs over a folder of tables --------------------------------------------------------------

def export_order_documents_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    docs = order_documents(t.order_headers, t.order_items, t.products, t.members)
    return write_documents(docs, scratch_folder(spark, "order-documents"), "order_id", "$.order_id")


def export_seller_review_documents_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    docs = seller_review_documents(t.members, t.seller_review, t.review_votes)
    return write_documents(docs, scratch_folder(spark, "seller-review-documents"), "user_id", "$.user.id")
