"""Grow the tables to stated sizes with synthetic rows.

New rows are modelled on existing ones: each takes over the values of a donor row, and where the donor
names a member or product, the new row names its twin among the new ones. So the skew of the data, such
as its hot sellers, stays as it is. Pairs that must be unique, stock of a product at a seller and reviews
of a seller by an author, follow a permutation of all possible pairs. It never repeats one, so leaving
out the pairs that exist already is all it takes to reach a size exactly.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.integrity import CHECKS, FOREIGN_KEYS, ROW_KEYS, UNIQUE
from bazaar.plans.ids import current_max
from bazaar.plans.ranking import global_positions
from bazaar.session import sized_for_narrow_rows
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

GROWN = ("members", "products", "account_balance", "balance_tx", "order_headers", "order_items", "inventory", "seller_review")
MOST_DAYS_TO_FULFIL = 14


@dataclass
class GrowthResult:
    tables: dict[str, DataFrame]
    report: DataFrame   # table_name, rows_before, target, rows_after, bad_rows


class Permutation:
    """Visits 0 to n - 1 in a seeded order, each once: place k holds k * step + start, modulo n."""

    def __init__(self, n: int, seed: int, purpose: str):
        draw = random.Random(f"{seed}:{purpose}")
        self.n, self.start = max(n, 1), draw.randrange(max(n, 1))
        self.step = max(int(self.n * draw.uniform(0.3, 0.7)), 1)
        while math.gcd(self.step, self.n) != 1:
            self.step += 1

    def at(self, k: Column) -> Column:
        wide = lambda value: F.lit(Decimal(value)).cast("decimal(19,0)")
        return F.pmod(k.cast("decimal(19,0)") * wide(self.step) + wide(self.start), wide(self.n)).cast("long")


def _numbered(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows with their place, from 0, in the order of `key`."""
    return global_positions(df, [F.col(key)], "_place").withColumn("_place", F.col("_place") - 1).checkpoint()


def _free_label(df: DataFrame, column: str) -> str:
    """A label 'grownN' that no value of the column has yet."""
    used = df.agg(F.max(F.regexp_extract(column, r"grown(\d{1,9})-", 1).try_cast("long"))).first()[0]
    return f"grown{(used or 0) + 1}"


class _Growth:
    def __init__(self, t, targets: Mapping[str, int], seed: int):
        self.t, self.targets, self.seed, self.spark = t, targets, seed, t["members"].sparkSession
        self.before = {name: t[name].count() for name in GROWN}
        self.new: dict[str, DataFrame] = {}

    def rows(self, name: str, donors: DataFrame, key: str = "id") -> DataFrame:
        """`_row` from 0 for every row that the table lacks, beside the values of a donor that keeps all check rules."""
        missing = max(self.targets.get(name, 0) - self.before[name], 0)
        for column, holds in CHECKS.get(name, []):
            donors = donors.filter(holds(F.col(column)))
        numbered = _numbered(donors, key)
        order = Permutation(numbered.count(), self.seed, name)
        wanted = self.spark.range(missing).select(F.col("id").alias("_row"), order.at(F.col("id") % order.n).alias("_place"))
        return wanted.join(numbered.withColumnRenamed("id", "_donor"), "_place", "left")

    def with_ids(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn("id", F.lit(current_max(self.t[name], "id")) + F.col("_row") + 1)

    def keep(self, name: str, rows: DataFrame) -> None:
        """Settle the new rows of a table, so that everything that refers to them sees the same ones."""
        self.new[name] = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.t[name].schema]).checkpoint()

    def all(self, name: str) -> DataFrame:
        return self.t[name].unionByName(self.new[name]) if name in self.new else self.t[name]

    def twins(self, name: str) -> DataFrame:
        """For each existing id the new one in its place, or itself where nothing is new."""
        old, new = _numbered(self.t[name].select("id")), _numbered(self.new[name].select("id"))
        n = new.count()
        if not n:
            return old.select("id", F.col("id").alias("_twin"))
        return old.withColumn("_place", F.col("_place") % n).join(new.withColumnRenamed("id", "_twin"), "_place").select("id", "_twin")

    def pairs(self, name: str, columns: tuple[str, str], parents: tuple[str, str], distinct: bool = False) -> DataFrame:
        """As many new pairs of parent ids as the table lacks rows, none of them there already; with `distinct`, never an id with itself."""
        first, second = (_numbered(self.all(parent).select("id")) for parent in parents)
        n_first, n_second = first.count(), second.count() - distinct
        missing = max(self.targets.get(name, 0) - self.before[name], 0)
        held = self.t[name].select(*columns).distinct()
        tries = missing + held.count()
        if missing and tries > n_first * n_second:
            raise ValueError(f"{name} can't have {self.targets[name]} rows: there are only {n_first * n_second} pairs")
        order = Permutation(n_first * n_second, self.seed, name)
        drawn = self.spark.range(tries if missing else 0).select(F.col("id").alias("_try"), order.at(F.col("id")).alias("_pair"))
        per = max(n_second, 1)
        places = drawn.select("_try", F.expr(f"_pair div {per}").alias("_one"), (F.col("_pair") % per).alias("_other"))
        if distinct:
            places = places.withColumn("_other", F.col("_other") + (F.col("_other") >= F.col("_one")).cast("long"))
        named = (places.join(first.select(F.col("_place").alias("_one"), F.col("id").alias(columns[0])), "_one")
                 .join(second.select(F.col("_place").alias("_other"), F.col("id").alias(columns[1])), "_other"))
        fresh = global_positions(named.join(held, list(columns), "left_anti"), [F.col("_try")], "_row")
        return fresh.filter(F.col("_row") <= missing).select((F.col("_row") - 1).alias("_row"), *columns)

    def bad_rows(self, name: str) -> int:
        """New rows that repeat a key, name a missing row, review themselves or are fulfilled before they were ordered."""
        new, key = self.new[name], ROW_KEYS[name]
        found = [new.limit(0)]

        def look_up(columns: list[str], wrong: DataFrame) -> None:
            """Find the new rows with `wrong` values. There should be none, and then the rows needn't be moved."""
            if wrong.count():
                found.append(new.join(wrong, columns, "left_semi"))

        for columns in [key, *UNIQUE.get(name, [])]:
            look_up(columns, self.all(name).groupBy(*columns).count().filter("count > 1"))
        parents = {column: parent for (table, column), parent in FOREIGN_KEYS.items() if table == name} | ({"seller_id": "members"} if name == "order_items" else {})
        for column, parent in parents.items():
            named = new.select(column).filter(F.col(column).isNotNull()).distinct()
            look_up([column], named.join(self.all(parent).select(F.col("id").alias(column)), column, "left_anti"))
        if name == "seller_review":
            found.append(new.filter("user_id = seller_id"))
        if name == "order_items":
            ordered = self.all("order_headers").select(F.col("id").alias("order_id"), "created_at")
            found.append(new.join(ordered, "order_id").filter("fulfilled_at <= created_at"))
        keys = found[0].select(*key)
        for rows in found[1:]:
            keys = keys.unionByName(rows.select(*key))
        return keys.distinct().count()


def grow_tables(t, targets: Mapping[str, int], seed: int = 0) -> GrowthResult:
    """Grow the tables `t` (by name) to `targets` rows each; a table that has more keeps them.

    Existing rows stay unchanged. `account_balance` has no target: every member without a balance gets one
    of zero. The same tables and seed give the same rows. Raises ValueError if a target exceeds the number
    of possible pairs.
    """
    g = _Growth(t, targets, seed)
    people, goods = _free_label(t["members"], "email"), _free_label(t["products"], "name")
    text = lambda column, other: F.coalesce(F.col(column), F.lit(other))
    some_time = F.lit("2020-01-01").cast("timestamp")  # only where a table is empty and gives no example

    rows = g.with_ids("members", g.rows("members", t["members"]))
    g.keep("members", rows.withColumns({"email": F.concat(F.lit(f"{people}-"), "id", F.lit("@example.invalid")), "full_name": text("full_name", "Member"),
                                        "address": text("address", "-"), "password_hash": F.lit(""), "created_at": F.coalesce("created_at", some_time),
                                        "cart": F.lit(None), "purchases": F.lit(None)}))
    rows = g.with_ids("products", g.rows("products", t["products"]))
    g.keep("products", rows.withColumns({"name": F.concat(text("name", "Product"), F.lit(f" {goods}-"), "id"), "price": F.coalesce("price", F.lit(1))}))
    member, product = g.twins("members").checkpoint(), g.twins("products").checkpoint()

    def twin(rows: DataFrame, column: str, of: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(of.withColumnRenamed("id", column), column, how).withColumn(column, F.col("_twin")).drop("_twin")

    lacking = g.all("members").select(F.col("id").alias("user_id")).join(t["account_balance"], "user_id", "left_anti")
    g.keep("account_balance", lacking.withColumn("balance_cents", F.lit(0)))
    # Where no example is left, the first member, product or order stands in.
    anyone, anything = (F.lit(g.all(name).agg(F.min("id")).first()[0]) for name in ("members", "products"))
    rows = g.with_ids("balance_tx", g.rows("balance_tx", twin(t["balance_tx"], "user_id", member)))
    g.keep("balance_tx", rows.withColumns({"user_id": F.coalesce("user_id", anyone), "amount_cents": F.coalesce("amount_cents", F.lit(1)),
                                           "created_at": F.coalesce("created_at", some_time)}))
    rows = g.with_ids("order_headers", g.rows("order_headers", twin(t["order_headers"], "buyer_id", member, "left")))
    g.keep("order_headers", rows.withColumns({"created_at": F.coalesce("created_at", some_time), "total_cents": F.coalesce("total_cents", F.lit(0)),
                                              "fulfilled": F.coalesce("fulfilled", F.lit(False))}))

    # New lines go to new orders, one after the other.
    orders = g.new["order_headers"] if not g.new["order_headers"].isEmpty() else t["order_headers"]
    open_to_lines = _numbered(orders.select("id", "created_at")).select(F.col("_place").alias("_order"), F.col("id").alias("order_id"), F.col("created_at").alias("_since"))
    donors = twin(twin(t["order_items"].drop("order_id"), "seller_id", member, "left"), "product_id", product)
    rows = g.with_ids("order_items", g.rows("order_items", donors)).withColumn("_order", F.col("_row") % max(open_to_lines.count(), 1)).join(open_to_lines, "_order")
    wait = F.make_dt_interval(secs=(1 + F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(MOST_DAYS_TO_FULFIL * 86_400))).cast("decimal(18,6)"))
    g.keep("order_items", rows.withColumns({"product_id": F.coalesce("product_id", anything), "quantity": F.coalesce("quantity", F.lit(1)),
                                            "unit_price_cents": F.coalesce("unit_price_cents", F.lit(100)),
                                            "fulfilled_at": F.when(F.col("fulfilled_at").isNotNull(), F.col("_since") + wait)}))

    stock = g.pairs("inventory", ("user_id", "product_id"), ("members", "products"))
    examples = t["inventory"].select("quantity", F.struct("user_id", "product_id", "quantity").alias("_key"))
    g.keep("inventory", stock.join(g.rows("inventory", examples, "_key"), "_row").withColumn("quantity", F.coalesce("quantity", F.lit(1))))
    written = g.pairs("seller_review", ("user_id", "seller_id"), ("members", "members"), distinct=True)
    rows = g.with_ids("seller_review", written.join(g.rows("seller_review", t["seller_review"].drop("user_id", "seller_id")), "_row"))
    g.keep("seller_review", rows.withColumns({"rating": F.coalesce("rating", F.lit(5)), "created_at": F.coalesce("created_at", some_time),
                                              "updated_at": F.coalesce("updated_at", some_time)}))

    sizes = {name: max(targets.get(name, 0), g.before[name]) for name in GROWN}
    sizes["account_balance"] = g.before["account_balance"] + lacking.count()
    report = [(name, g.before[name], sizes[name], g.all(name).count(), g.bad_rows(name)) for name in GROWN]
    return GrowthResult({name: g.all(name) for name in GROWN},
                        g.spark.createDataFrame(report, "table_name string, rows_before long, target long, rows_after long, bad_rows long"))


def doubled(t) -> dict[str, int]:
    return {name: 2 * t[name].count() for name in GROWN}


def per_member_and_order(t) -> dict[str, int]:
    """Twice the members, products and orders; per member four ledger entries, five stock rows and 2.2 reviews; three lines an order."""
    members, products, orders = (2 * t[name].count() for name in ("members", "products", "order_headers"))
    return {"members": members, "products": products, "order_headers": orders, "balance_tx": 4 * members, "inventory": 5 * members,
            "seller_review": 22 * members // 10, "order_items": 3 * orders}


def _publish(spark: SparkSession, res: GrowthResult, target: str | None) -> DataFrame:
    return publish_tables(spark, {**res.tables, "report": res.report}, target)["report"]


def grow_tables_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Double the core tables; publish the grown set with its size report as the next version below `target`."""
    t = load_tables(spark, root)
    with sized_for_narrow_rows(spark):
        return _publish(spark, grow_tables(t, doubled(t)), target)


def grow_to_targets_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Grow the core tables to fixed rates per member and order; publish them with their report below `target`."""
    t = load_tables(spark, root)
    with sized_for_narrow_rows(spark):
        return _publish(spark, grow_tables(t, per_member_and_order(t)), target)
