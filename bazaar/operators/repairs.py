"""Repair a table set: take out the rows that break a declared rule, and whatever depended on them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.integrity import CHECKED_TABLES, CHECKS, FOREIGN_KEYS, ROW_KEYS, UNIQUE, key_text
from bazaar.schemas import SCHEMAS
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

# Parents before the tables that refer to them.
REPAIR_ORDER = ("members", "products", "order_headers", "account_balance", "balance_tx", "order_items", "inventory",
                "product_review", "seller_review", "review_votes", "cart_lines")


@dataclass
class Repair:
    tables: dict[str, DataFrame]        # the rows that stay
    quarantined: dict[str, DataFrame]   # the others in full, with their `reason`

    def report(self) -> DataFrame:
        """table_name, key_text and reason of every quarantined row."""
        parts = [rows.select(F.lit(name).alias("table_name"), key_text(ROW_KEYS[name]).alias("key_text"), "reason") for name, rows in self.quarantined.items()]
        return reduce(DataFrame.unionByName, parts)


def _with_parent(df: DataFrame, parent: DataFrame, columns: dict[str, str], flag: str) -> DataFrame:
    """Add `flag`: whether the columns name a row of `parent`, whose keys are unique. Nulls name none."""
    keys = parent.select(*[F.col(theirs).alias(f"_{flag}_{theirs}") for theirs in columns.values()], F.lit(True).alias(flag))
    same = reduce(Column.__and__, [F.col(ours) == F.col(f"_{flag}_{theirs}") for ours, theirs in columns.items()])
    return df.join(keys, same, "left").select(*df.columns, F.coalesce(flag, F.lit(False)).alias(flag))


def _judged(name: str, df: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with the first `reason` to take each out, null for those that stay."""
    columns = df.columns
    faults = [F.col(f.name).isNull() for f in SCHEMAS[name].fields if not f.nullable]
    faults += [~F.coalesce(holds(F.col(column)), F.lit(True)) for column, holds in CHECKS.get(name, [])]
    dangling = []
    for (table, column), parent in FOREIGN_KEYS.items():
        if table == name:
            df = _with_parent(df, kept[parent], {column: "id"}, f"_has_{column}")
            if (name, column) == ("order_headers", "buyer_id"):  # an order outlives its buyer
                df = df.withColumn(column, F.when(F.col(f"_has_{column}"), F.col(column)))
            else:
                dangling.append(F.col(column).isNotNull() & ~F.col(f"_has_{column}"))
    if name == "review_votes":
        reviews = [kept[f"{subject}_review"].select("id", F.lit(subject).alias("subject")) for subject in ("product", "seller")]
        df = _with_parent(df, reviews[0].unionByName(reviews[1]), {"review_id": "id", "subject": "subject"}, "_has_review")
        dangling.append(F.col("review_id").isNotNull() & ~F.col("_has_review"))
    any_of = lambda conditions: reduce(Column.__or__, conditions, F.lit(False))
    df = df.select(*columns, F.when(any_of(faults), "check").when(any_of(dangling), "foreign_key").alias("reason"))
    # The largest stock or the lowest id is preferred; the other columns settle ties the same way on every run.
    first = [F.desc("quantity")] if name == "inventory" else []
    order = first + [F.col(c) for c in columns if not SCHEMAS[name][c].dataType.typeName() == "array"]
    for i, key in enumerate([ROW_KEYS[name], *UNIQUE.get(name, [])]):
        df = df.withColumn(f"_place{i}", F.row_number().over(Window.partitionBy(*key, F.col("reason").isNull()).orderBy(*order)))
    repeated = any_of([F.col(f"_place{i}") > 1 for i in range(1 + len(UNIQUE.get(name, [])))])
    return df.select(*columns, F.coalesce("reason", F.when(repeated, "duplicate")).alias("reason"))


def repair_tables(tables) -> Repair:
    """Split every table into rows that keep all declared rules and rows that don't.

    A row goes for the first reason that holds: 'check' (a missing or forbidden value), 'foreign_key' (it
    refers to a row that is missing or went itself) or 'duplicate' (a sound row with the same key is
    preferred). An order whose buyer is gone stays, without a buyer. Each table is checkpointed once
    judged, as the tables that refer to it read it several times.
    """
    kept: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    for name in REPAIR_ORDER:
        judged = _judged(name, tables[name], kept).checkpoint()
        kept[name] = judged.filter("reason IS NULL").drop("reason")
        quarantined[name] = judged.filter("reason IS NOT NULL")
    return Repair({name: kept[name] for name in CHECKED_TABLES}, quarantined)


def repair_tables_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair a table folder; publish the repaired tables, the quarantined rows and the report together below `target`."""
    repair = repair_tables(load_tables(spark, root))
    rows = {f"quarantined_{name}": rows for name, rows in repair.quarantined.items()}
    return publish_tables(spark, repair.tables | rows | {"quarantine_report": repair.report()}, target)["quarantine_report"]
