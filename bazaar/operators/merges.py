"""Merge accounts of one person: members whose e-mails differ only in case or edge white space.

One table of old and kept ids is applied to every reference. Only rows that name a merged person can
collide afterwards, so only they are combined: balances and stock add up, and the latest review or
vote stays. All other rows pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.text import normalise_email
from bazaar.session import checkpoint_root
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

# Where each table names a member.
MEMBER_COLUMNS = {
    "account_balance": ["user_id"], "balance_tx": ["user_id"], "order_headers": ["buyer_id"], "order_items": ["seller_id"], "inventory": ["user_id"],
    "product_review": ["user_id"], "seller_review": ["user_id", "seller_id"], "review_votes": ["user_id"], "cart_lines": ["user_id"],
}


@dataclass
class MergeResult:
    people: DataFrame              # kept_id, merged_ids and what the person owns after the merge
    tables: dict[str, DataFrame]   # the new versions of all tables that name members


def same_people(members: DataFrame) -> DataFrame:
    """kept_id and merged_ids for every person with several accounts. Blank e-mails match nobody."""
    by_email = members.select("id", normalise_email("email").alias("email")).filter("email <> ''").groupBy("email")
    return by_email.agg(F.min("id").alias("kept_id"), F.sort_array(F.collect_list("id")).alias("ids")).filter("size(ids) > 1").select(
        "kept_id", F.slice("ids", 2, F.size("ids") - 1).alias("merged_ids"))


def _total(column: str, kind: str) -> Column:
    """A sum as `kind`; what doesn't fit counts as the nearest value that does."""
    most = (1 << (31 if kind == "int" else 63)) - 1
    return F.greatest(F.least(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(most)), F.lit(-most)).cast(kind).alias(column)


def merge_duplicate_members(t) -> MergeResult:
    """Keep the account with the lowest id of every person in the tables `t` (by name), and give it all they own.

    Of several reviews by one author of one subject the last updated stays, and of several votes on one
    review the newest; votes on reviews that go, go too.
    """
    checkpoint_root(t["members"].sparkSession)
    people = same_people(t["members"]).checkpoint()
    kept = people.select(F.explode(F.concat(F.array("kept_id"), "merged_ids")).alias("_old"), F.col("kept_id").alias("_kept"))

    def repointed(name: str) -> tuple[DataFrame, DataFrame]:
        """The table's rows that name no merged person, and those that do, with the ids that stay."""
        df, names = t[name].withColumn("_merged", F.lit(False)), t[name].columns
        for column in MEMBER_COLUMNS[name]:
            df = (df.join(kept, df[column] == kept["_old"], "left").withColumn("_merged", F.col("_merged") | F.col("_kept").isNotNull())
                  .withColumn(column, F.coalesce("_kept", column)).drop("_old", "_kept"))
        return df.filter(~F.col("_merged")).select(*names), df.filter("_merged").select(*names)

    def latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
        return rows.withColumn("_place", F.row_number().over(window))

    tables = {"members": t["members"].join(people.select(F.explode("merged_ids").alias("id")), "id", "left_anti")}
    for name in ("balance_tx", "order_headers", "order_items", "cart_lines"):
        others, theirs = repointed(name)
        tables[name] = others.unionByName(theirs)
    others, theirs = repointed("account_balance")
    tables["account_balance"] = others.unionByName(theirs.groupBy("user_id").agg(_total("balance_cents", "long")))
    others, theirs = repointed("inventory")
    tables["inventory"] = others.unionByName(theirs.groupBy("user_id", "product_id").agg(_total("quantity", "int")))
    gone = None
    for subject, name in (("product", "product_review"), ("seller", "seller_review")):
        others, theirs = repointed(name)
        ranked = latest(theirs, ["user_id", f"{subject}_id"], ["updated_at", "id"]).checkpoint()
        tables[name] = others.unionByName(ranked.filter("_place = 1").drop("_place"))
        dropped = ranked.filter("_place > 1").select(F.col("id").alias("review_id"), F.lit(subject).alias("subject"))
        gone = dropped if gone is None else gone.unionByName(dropped)
    others, theirs = repointed("review_votes")
    newest = latest(theirs, ["user_id", "review_id", "subject"], ["created_at", "vote_value"]).filter("_place = 1").drop("_place")
    tables["review_votes"] = others.unionByName(newest).join(gone, ["review_id", "subject"], "left_anti").select(*others.columns)
    return MergeResult(_owned(people, tables), tables)


def _owned(people: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each merged person has in the new tables."""
    out = people
    n = F.count(F.lit(1))
    reviews = tables["product_review"].select("user_id").unionByName(tables["seller_review"].select("user_id"))
    for df, column, values in (
            (tables["account_balance"], "user_id", {"balance_cents": F.max("balance_cents")}),
            (tables["order_headers"], "buyer_id", {"orders_bought": n}),
            (tables["order_items"], "seller_id", {"lines_sold": n}),
            (tables["inventory"], "user_id", {"listings": n, "units_in_stock": F.sum(F.col("quantity").cast("long"))}),
            (reviews, "user_id", {"reviews_written": n}),
            (tables["seller_review"], "seller_id", {"reviews_received": n})):
        own = df.withColumnRenamed(column, "kept_id").join(people.select("kept_id"), "kept_id", "left_semi")
        out = out.join(own.groupBy("kept_id").agg(*[value.alias(name) for name, value in values.items()]), "kept_id", "left")
    return out.na.fill(0).select("kept_id", "merged_ids", "balance_cents", "orders_bought", "lines_sold", "listings", "units_in_stock", "reviews_written", "reviews_received")


def merge_duplicate_members_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the accounts in a table folder; publish the new tables and the report as the next version below `target`."""
    res = merge_duplicate_members(load_tables(spark, root))
    return publish_tables(spark, {"people": res.people, **res.tables}, target)["people"]
