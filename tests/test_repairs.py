"""Repaired tables keep every rule, and nothing sound is lost; buyer cohorts against DuckDB."""

import pytest

from bazaar.operators import cohorts, integrity, repairs
from bazaar.sources.snapshots import read_current
from bazaar.tables import load_tables
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_keep_every_rule(spark, data_root, folder):
    tables = load_tables(spark, f"{data_root}/{folder}")
    repair = repairs.repair_tables(tables)
    assert repair.report().count() > 0
    assert integrity.constraint_violations(repair.tables).isEmpty()
    for name, kept in repair.tables.items():
        assert kept.count() + repair.quarantined[name].count() == tables[name].count()
    assert repairs.repair_tables(repair.tables).report().isEmpty()


def test_reasons(spark, sf0001):
    # Two made-up members share an e-mail; the second one's stock, orders and reviews follow.
    t = load_tables(spark, sf0001)
    tables = {name: t[name].limit(0) for name in integrity.CHECKED_TABLES}

    def put(name, *rows):
        sample = t[name].limit(1).collect()[0].asDict()
        tables[name] = spark.createDataFrame([tuple((sample | row).values()) for row in rows], t[name].schema)

    put("members", {"id": 1, "email": "a@example.com"}, {"id": 2, "email": "a@example.com"}, {"id": 3, "email": "c@example.com"})
    put("products", {"id": 7, "name": "Lamp"})
    put("order_headers", {"id": 10, "buyer_id": 2}, {"id": 11, "buyer_id": 3})
    put("order_items", {"id": 20, "order_id": 10, "product_id": 7, "quantity": 1}, {"id": 21, "order_id": 12, "product_id": 7, "quantity": 1},
        {"id": 22, "order_id": 12, "product_id": 7, "quantity": 0})
    put("inventory", {"user_id": 1, "product_id": 7, "quantity": 4}, {"user_id": 1, "product_id": 7, "quantity": 9}, {"user_id": 1, "product_id": 7, "quantity": -1},
        {"user_id": 2, "product_id": 7, "quantity": 5})
    put("product_review", {"id": 30, "user_id": 2, "product_id": 7, "rating": 5})
    put("review_votes", {"user_id": 3, "review_id": 30, "subject": "product", "vote_value": 1})
    repair = repairs.repair_tables(tables)
    assert sorted(tuple(row) for row in repair.report().collect()) == [
        ("inventory", "1,7", "check"), ("inventory", "1,7", "duplicate"), ("inventory", "2,7", "foreign_key"), ("members", "2", "duplicate"),
        ("order_items", "21", "foreign_key"), ("order_items", "22", "check"), ("product_review", "30", "foreign_key"), ("review_votes", "3,30,product", "foreign_key")]
    assert {row.id: row.buyer_id for row in repair.tables["order_headers"].collect()} == {10: None, 11: 3}
    assert [row.quantity for row in repair.tables["inventory"].collect()] == [9]


def test_repaired_tables_are_published(spark, sf0001, scratch_dir):
    report = repairs.repair_tables_job(spark, sf0001, scratch_dir)
    assert report.filter("table_name = 'order_items'").count() == read_current(spark, scratch_dir, "quarantined_order_items").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyer_cohorts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(cohorts.buyer_cohorts_job(spark, root), duck(root), cohorts.BUYER_COHORTS_SQL) > 50
