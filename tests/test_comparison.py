"""Comparing stored versions of the tables, on made-up rows and on edited copies of real ones."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators.integrity import CHECKED_TABLES
from bazaar.sources import comparison, snapshots
from bazaar.tables import load_tables

ROWS = "id long, name string, tags array<int>, size int"


def changes(spark, old, new, **options):
    tables = [spark.createDataFrame(rows, ROWS) for rows in (old, new)]
    return {(r.key_text, r.change, tuple(r.changed_columns)) for r in comparison.compare_tables(*tables, ["id"], **options).collect()}


@pytest.mark.parametrize("buckets", [1, 7, comparison.BUCKETS])
def test_rows_cancel_out_one_for_one(spark, buckets):
    old = [(1, "a", [1], 1), (2, "b", None, 2), (3, "c", [], None), (4, "d", [1], 1), (4, "d", [1], 1), (5, "e", None, None), (7, None, None, 42)]
    new = [(5, "e", None, None), (1, "A", [1], 1), (2, "b", [], 3), (4, "d", [1], 1), (6, "f", None, None), (3, "c", [], None), (7, "", None, None)]
    want = {("1", "changed", ("name",)), ("2", "changed", ("size", "tags")), ("4", "removed", ()), ("6", "added", ()), ("7", "changed", ("name", "size"))}
    assert changes(spark, old, new, buckets=buckets) == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(spark, new, old, buckets=buckets) == {(key, swap[change], columns) for key, change, columns in want}
    assert changes(spark, old, old[::-1], buckets=buckets) == set()


def test_one_edited_row_is_found(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    tables = {name: t[name] for name in CHECKED_TABLES}
    line = t.order_items.agg(F.max("id")).first()[0]
    edited = t.order_items.withColumn("quantity", F.col("quantity") + (F.col("id") == line).cast("int"))
    snapshots.publish_version(spark, tables, scratch_dir, "1")
    snapshots.publish_version(spark, {**{name: df.repartition(3) for name, df in tables.items()}, "order_items": edited}, scratch_dir, "2")
    assert [tuple(r) for r in comparison.compare_versions(spark, scratch_dir, "1", "2").collect()] == [("order_items", str(line), "changed", ["quantity"])]
    assert comparison.differing_buckets(t.order_items, edited, ["id"]).count() == 1


def test_rows_of_equal_buckets_stay_where_they_are(spark, monkeypatch):
    old, new = (spark.createDataFrame([(1, "a", [1], 1), (2, name, None, 2)], ROWS) for name in "bc")
    monkeypatch.setattr(comparison, "BUCKETS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = comparison.compare_tables(old, new, ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_tables_get_more_buckets(spark, sf0001, scratch_dir, monkeypatch):
    t, used = load_tables(spark, sf0001), {}
    snapshots.publish_version(spark, {name: t[name] for name in CHECKED_TABLES}, scratch_dir, "1")
    compare = comparison.compare_tables

    def spy(old, new, keys, buckets):
        used[old.count()] = buckets
        return compare(old, new, keys, buckets)

    monkeypatch.setattr(comparison, "BUCKETS", 10)
    monkeypatch.setattr(comparison, "compare_tables", spy)
    assert comparison.compare_versions(spark, scratch_dir, "1", "1").isEmpty()
    assert used == {rows: max(10, rows // comparison.ROWS_PER_BUCKET) for rows in used} and max(used.values()) > 10
