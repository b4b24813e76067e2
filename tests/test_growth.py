"""Grown tables have exactly the wanted sizes and break no rule that the tables kept before."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import growth
from bazaar.operators.integrity import CHECKED_TABLES, constraint_violations
from bazaar.schemas import SCHEMAS
from bazaar.session import NARROW_ROWS
from bazaar.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_meet_their_targets(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    targets = growth.per_member_and_order(t)
    res = growth.grow_tables(t, targets)
    for row in res.report.collect():
        assert row.rows_after == row.target == res.tables[row.table_name].count() and row.bad_rows == 0
        if row.table_name in targets:
            assert row.target == max(targets[row.table_name], row.rows_before)
        assert t[row.table_name].exceptAll(res.tables[row.table_name]).isEmpty()
    failures = constraint_violations({**{name: t[name] for name in CHECKED_TABLES}, **res.tables})
    assert failures.exceptAll(constraint_violations(t)).isEmpty()


def test_the_same_seed_gives_the_same_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    first, again = (growth.grow_tables(t, growth.doubled(t), 3).tables for _ in range(2))
    for name in growth.GROWN:
        assert first[name].exceptAll(again[name]).isEmpty(), name


def test_permutations_visit_everything_once(spark):
    for n in (1, 2, 7, 1000):
        order = growth.Permutation(n, 5, "x")
        assert sorted(row[0] for row in spark.range(n).select(order.at(F.col("id"))).collect()) == list(range(n))


def test_small_and_empty_tables(spark):
    """Made-up members and products without any example rows in the other tables."""
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in growth.GROWN}
    few = {**empty, "members": empty["members"].unionByName(spark.range(3).selectExpr(
        "id + 1 id", "concat('grown7-', id, '@x') email", "'n' full_name", "'a' address", "'' password_hash", "timestamp'2024-01-01' created_at",
        "cast(null as array<int>) cart", "cast(null as array<int>) purchases"))}
    report = {r.table_name: r for r in growth.grow_tables(few, {"members": 4, "products": 2, "order_headers": 2, "order_items": 5, "balance_tx": 3,
                                                                "inventory": 8, "seller_review": 12}).report.collect()}
    assert {name: (r.rows_after, r.bad_rows) for name, r in report.items()} == {
        "members": (4, 0), "products": (2, 0), "account_balance": (4, 0), "balance_tx": (3, 0), "order_headers": (2, 0), "order_items": (5, 0),
        "inventory": (8, 0), "seller_review": (12, 0)}
    with pytest.raises(ValueError):
        growth.grow_tables(few, {"products": 2, "inventory": 7})
    assert {r.rows_after for r in growth.grow_tables(empty, growth.per_member_and_order(empty)).report.collect()} == {0}


@pytest.mark.parametrize("job", [growth.grow_tables_job, growth.grow_to_targets_job])
def test_tables_grow_in_tasks_for_narrow_rows(spark, sf0001, monkeypatch, job):
    key, used = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    monkeypatch.setattr(growth, "grow_tables", lambda t, targets: used.append(spark.conf.get(key)))
    monkeypatch.setattr(growth, "_publish", lambda *_: None)
    before = spark.conf.get(key)
    job(spark, sf0001)
    assert used == [NARROW_ROWS[key]] and spark.conf.get(key) == before
