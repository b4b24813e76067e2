"""Declared integrity rules of the table set, and the schema's delete rules.

Every rule is a filter, a grouped count or an anti join; the report is their union.
Rows failing NOT NULL, CHECK or FOREIGN KEY rules are identified by their table's
key; PRIMARY KEY and UNIQUE failures give the duplicated value once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.schemas import SCHEMAS
from bazaar.session import sized_for_narrow_rows
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

CHECKED_TABLES = ("members", "account_balance", "balance_tx", "products", "order_headers", "order_items",
                  "inventory", "product_review", "seller_review", "review_votes", "cart_lines")

# Key identifying a row of each table in the report.
ROW_KEYS = {
    "members": ["id"], "account_balance": ["user_id"], "balance_tx": ["id"], "products": ["id"],
    "order_headers": ["id"], "order_items": ["id"], "inventory": ["user_id", "product_id"],
    "product_review": ["id"], "seller_review": ["id"], "review_votes": ["user_id", "review_id", "subject"],
    "cart_lines": ["id"],
}

# CHECK rules as (column, predicate on the column that must hold).
CHECKS = {
    "order_items": [("quantity", lambda c: c > 0), ("unit_price_cents", lambda c: c >= 0)],
    "inventory": [("quantity", lambda c: c >= 0)],
    "product_review": [("rating", lambda c: c.between(1, 5))],
    "seller_review": [("rating", lambda c: c.between(1, 5))],
    "review_votes": [("vote_value", lambda c: c.isin(-1, 1))],
    "cart_lines": [("quantity", lambda c: c > 0)],
}

UNIQUE = {
    "members": [["email"]], "products": [["name"]],
    "product_review": [["user_id", "product_id"]], "seller_review": [["user_id", "seller_id"]],
}

# (table, column) -> referenced table; order_items.seller_id is deliberately unchecked.
FOREIGN_KEYS = {
    ("account_balance", "user_id"): "members", ("balance_tx", "user_id"): "members",
    ("order_headers", "buyer_id"): "members", ("order_items", "order_id"): "order_headers",
    ("order_items", "product_id"): "products", ("inventory", "user_id"): "members",
    ("inventory", "product_id"): "products", ("product_review", "user_id"): "members",
    ("product_review", "product_id"): "products", ("seller_review", "user_id"): "members",
    ("seller_review", "seller_id"): "members", ("review_votes", "user_id"): "members",
    ("cart_lines", "user_id"): "members", ("cart_lines", "product_id"): "products",
}


def key_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _report(df: DataFrame, table: str, rule: str, key_cols: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(key_cols).alias("key_text"))


def constraint_violations(tables) -> DataFrame:
    parts: list[DataFrame] = []
    for name in CHECKED_TABLES:
        df, key = tables[name], ROW_KEYS[name]
        # NOT NULL and CHECK rules in one pass: each row lists the rules it breaks.
        rules = [(f"not_null:{f.name}", F.col(f.name).isNull()) for f in SCHEMAS[name].fields if not f.nullable]
        rules += [(f"check:{col}", ~ok(F.col(col))) for col, ok in CHECKS.get(name, [])]
        broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda r: r.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"),
                               key_text(key).alias("key_text")))
        pk_dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(_report(pk_dups, name, "primary_key:" + ",".join(key), key))
        for cols in UNIQUE.get(name, []):
            dups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            parts.append(_report(dups, name, "unique:" + ",".join(cols), cols))
    for (name, col), parent in FOREIGN_KEYS.items():
        df = tables[name]
        ids = tables[parent].select(F.col("id").alias(col))
        missing = df.filter(F.col(col).isNotNull()).join(ids, col, "left_anti")
        parts.append(_report(missing, name, f"foreign_key:{col}", ROW_KEYS[name]))
    votes = tables["review_votes"]
    reviews = (tables["product_review"].select(F.col("id").alias("review_id"), F.lit("product").alias("subject"))
               .unionByName(tables["seller_review"].select(F.col("id").alias("review_id"),
                                                           F.lit("seller").alias("subject"))))
    orphan_votes = votes.filter(F.col("review_id").isNotNull()).join(reviews, ["review_id", "subject"], "left_anti")
    parts.append(_report(orphan_votes, "review_votes", "foreign_key:review_id", ROW_KEYS["review_votes"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class CascadeResult:
    report: DataFrame                 # table_name, rows_before, rows_after, rows_changed
    tables: dict[str, DataFrame]      # the new versions of the affected tables


def cascade_delete_members(tables, doomed: DataFrame) -> CascadeResult:
    """Delete the members in `doomed` (column id) and apply the delete rules to dependants."""
    gone = doomed.select(F.col("id").alias("_gone")).distinct()

    def without(df: DataFrame, col: str) -> DataFrame:
        return df.join(gone, F.col(col) == F.col("_gone"), "left_anti")

    new = {
        "members": without(tables["members"], "id"),
        "account_balance": without(tables["account_balance"], "user_id"),
        "balance_tx": without(tables["balance_tx"], "user_id"),
        "inventory": without(tables["inventory"], "user_id"),
        "cart_lines": without(tables["cart_lines"], "user_id"),
        "product_review": without(tables["product_review"], "user_id"),
        "seller_review": without(without(tables["seller_review"], "user_id"), "seller_id"),
        "order_items": tables["order_items"],
    }
    dropped = (tables["product_review"].join(new["product_review"], "id", "left_anti")
               .select(F.col("id").alias("review_id"), F.lit("product").alias("subject"))
               .unionByName(tables["seller_review"].join(new["seller_review"], "id", "left_anti")
                            .select(F.col("id").alias("review_id"), F.lit("seller").alias("subject"))))
    new["review_votes"] = without(tables["review_votes"], "user_id").join(dropped, ["review_id", "subject"],
                                                                          "left_anti")
    headers = tables["order_headers"].join(gone.withColumn("_hit", F.lit(True)),
                                           F.col("buyer_id") == F.col("_gone"), "left")
    new["order_headers"] = headers.select("id", F.when(F.col("_hit"), F.lit(None).cast("long"))
                                          .otherwise(F.col("buyer_id")).alias("buyer_id"),
                                          "created_at", "total_cents", "fulfilled")
    changed = {"order_headers": headers.filter(F.col("_hit")).count()}
    order = ["members", "account_balance", "balance_tx", "order_headers", "order_items", "inventory",
             "product_review", "seller_review", "review_votes", "cart_lines"]
    rows = [(n, tables[n].count(), new[n].count(), changed.get(n, 0)) for n in order]
    report = doomed.sparkSession.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, rows_changed long")
    return CascadeResult(report, new)


@dataclass
class ProductDeleteResult:
    outcomes: DataFrame   # product_id, status, lines_blocking, inventory_removed, reviews_removed, votes_removed
    tables: dict[str, DataFrame]


def cascade_delete_products(tables, doomed: DataFrame) -> ProductDeleteResult:
    ids = doomed.select(F.col("id").alias("product_id")).distinct()
    refs = (tables["order_items"].select("product_id").unionAll(tables["cart_lines"].select("product_id"))
            .join(ids, "product_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias("refs")))
    decided = ids.join(refs, "product_id", "left").withColumn("refs", F.coalesce("refs", F.lit(0)).cast("long"))
    deletable = decided.filter(F.col("refs") == 0).select("product_id")
    inv = tables["inventory"].join(deletable, "product_id", "left_semi").groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("inv"))
    doomed_reviews = tables["product_review"].join(deletable, "product_id", "left_semi") \
        .select(F.col("id").alias("review_id"), "product_id")
    revs = doomed_reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("revs"))
    votes = (tables["review_votes"].filter(F.col("subject") == "product").join(doomed_reviews, "review_id")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("votes")))
    blocked = F.col("refs") > 0

    def n(c):
        return F.when(blocked, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long")

    outcomes = (decided.join(inv, "product_id", "left").join(revs, "product_id", "left")
                .join(votes, "product_id", "left")
                .select("product_id", F.when(blocked, F.lit("blocked")).otherwise(F.lit("deleted")).alias("status"),
                        F.col("refs").alias("lines_blocking"), n("inv").alias("inventory_removed"),
                        n("revs").alias("reviews_removed"), n("votes").alias("votes_removed")))
    new = {
        "products": tables["products"].join(deletable.withColumnRenamed("product_id", "id"), "id", "left_anti"),
        "inventory": tables["inventory"].join(deletable, "product_id", "left_anti"),
        "product_review": tables["product_review"].join(deletable, "product_id", "left_anti"),
        "review_votes": tables["review_votes"].join(
            doomed_reviews.select("review_id", F.lit("product").alias("subject")), ["review_id", "subject"],
            "left_anti"),
    }
    return ProductDeleteResult(outcomes, new)


# Jobs over a folder of tables --------------------------------------------------------------

def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Check every declared rule and publish the violation report."""
    report = constraint_violations(load_tables(spark, root))
    with sized_for_narrow_rows(spark):
        return publish_tables(spark, {"violations": report})["violations"]


def publish_member_cascade(spark: SparkSession, tables, doomed: DataFrame) -> DataFrame:
    """Delete members, publish every affected table's new version, and return the report."""
    res = cascade_delete_members(tables, doomed)
    return publish_tables(spark, {**res.tables, "report": res.report})["report"]


def publish_product_cascade(spark: SparkSession, tables, doomed: DataFrame) -> DataFrame:
    """Delete products where allowed, publish the new tables, and return the per-product outcomes."""
    res = cascade_delete_products(tables, doomed)
    return publish_tables(spark, {**res.tables, "outcomes": res.outcomes})["outcomes"]
