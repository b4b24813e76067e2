"""Constraint report, delete cascades, documents and sketches."""

import json

from pyspark.sql import functions as F

from bazaar.operators import integrity, sketches
from bazaar.session import NARROW_ROWS
from bazaar.sources import documents
from bazaar.tables import load_tables
from tests.helpers import duck


def test_constraint_report_on_odd_tables(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    rows = integrity.constraint_violations(t).collect()
    keys = [(r.table_name, r.rule, r.key_text) for r in rows]
    assert len(keys) == len(set(keys))
    con = duck(f"{data_root}/odd")
    dup_inventory = con.execute("SELECT count(*) FROM (SELECT user_id, product_id FROM inventory GROUP BY 1, 2 "
                                "HAVING count(*) > 1)").fetchall()[0][0]
    assert sum(1 for k in keys if k[:2] == ("inventory", "primary_key:user_id,product_id")) == dup_inventory
    neg = con.execute("SELECT count(*) FROM inventory WHERE quantity < 0").fetchall()[0][0]
    assert sum(1 for k in keys if k[:2] == ("inventory", "check:quantity")) == neg
    missing = con.execute("SELECT count(*) FROM review_votes v WHERE NOT EXISTS (SELECT 1 FROM product_review r "
                          "WHERE v.subject = 'product' AND r.id = v.review_id) AND NOT EXISTS (SELECT 1 FROM "
                          "seller_review r WHERE v.subject = 'seller' AND r.id = v.review_id)").fetchall()[0][0]
    assert sum(1 for k in keys if k[:2] == ("review_votes", "foreign_key:review_id")) == missing


def test_report_is_made_in_tasks_for_narrow_rows(spark, sf0001, monkeypatch):
    """Ids compress so well that tasks of the usual size hold millions of them."""
    key, used = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(key)

    def publish(session, tables):
        used.append(session.conf.get(key))
        return tables

    monkeypatch.setattr(integrity, "publish_tables", publish)
    integrity.constraint_violations_job(spark, sf0001)
    assert used == [NARROW_ROWS[key]] and spark.conf.get(key) == before


def test_member_cascade_leaves_no_new_dangling_keys(spark, sf001):
    t = load_tables(spark, sf001)
    before = {(r.table_name, r.rule) for r in integrity.constraint_violations(t).filter(
        F.col("rule").startswith("foreign_key")).collect()}
    res = integrity.cascade_delete_members(t, t.members.filter(F.col("id") % 50 == 0))
    report = {r.table_name: (r.rows_before, r.rows_after, r.rows_changed) for r in res.report.collect()}
    assert report["members"][1] < report["members"][0]
    assert all(v[2] == 0 for k, v in report.items() if k != "order_headers")
    new_tables = {**{n: t[n] for n in integrity.CHECKED_TABLES}, **res.tables}
    after = integrity.constraint_violations(new_tables).filter(F.col("rule").startswith("foreign_key"))
    new_failures = after.join(integrity.constraint_violations(t).filter(F.col("rule").startswith("foreign_key")),
                              ["table_name", "rule", "key_text"], "left_anti")
    assert new_failures.count() == 0, before


def test_product_cascade_blocks_referenced_products(spark):
    products = spark.createDataFrame([(1, "a", 1.0, True), (2, "b", 1.0, True)],
                                     "id long, name string, price double, available boolean")
    tables = {
        "products": products,
        "order_items": spark.createDataFrame([(10, 1)], "id long, product_id long"),
        "cart_lines": spark.createDataFrame([(20, 1)], "id long, product_id long"),
        "inventory": spark.createDataFrame([(5, 1, 3), (5, 2, 4)], "user_id long, product_id long, quantity int"),
        "product_review": spark.createDataFrame([(7, 9, 2)], "id long, user_id long, product_id long"),
        "review_votes": spark.createDataFrame([(3, 7, "product"), (4, 7, "seller")],
                                              "user_id long, review_id long, subject string"),
    }
    res = integrity.cascade_delete_products(tables, products.select("id"))
    out = {r.product_id: tuple(r)[1:] for r in res.outcomes.collect()}
    assert out == {1: ("blocked", 2, 0, 0, 0), 2: ("deleted", 0, 1, 1, 1)}
    assert [r.id for r in res.tables["products"].collect()] == [1]
    assert res.tables["review_votes"].count() == 1


def test_order_documents(spark, sf001):
    t = load_tables(spark, sf001)
    docs = {r.order_id: json.loads(r.doc) for r in documents.order_documents(
        t.order_headers, t.order_items, t.products, t.members).collect()}
    assert len(docs) == t.order_headers.count()
    empty = [d for d in docs.values() if d["item_count"] == 0]
    assert empty and all(d["all_fulfilled"] and d["items"] == [] for d in empty)
    some = next(d for d in docs.values() if d["item_count"] > 1)
    assert set(some["items"][0]) == {"product_id", "product_name", "quantity", "unit_price_cents",
                                     "line_total_cents", "fulfilled", "seller_id", "seller_name"}
    assert "buyer_id" in some and some["order_created_at"].endswith("+00:00")


def test_seller_review_documents(spark, sf001):
    t = load_tables(spark, sf001)
    docs = [json.loads(r.doc) for r in documents.seller_review_documents(t.members, t.seller_review,
                                                                         t.review_votes).collect()]
    assert len(docs) == t.members.count()
    assert all(len(d["reviews"]) <= 5 and d["summary"]["review_count"] >= len(d["reviews"]) for d in docs)
    assert any(d["reviews"] for d in docs)


def test_sketch_error_bounds(spark, sf001):
    t = load_tables(spark, sf001)
    est = {r.seller_id: (r.lines, r.buyers_est, r.products_est)
           for r in sketches.approx_seller_reach(t.order_items, t.order_headers).collect()}
    con = duck(sf001)
    exact = {r[0]: r[1:] for r in con.execute(
        "SELECT seller_id, count(*), count(DISTINCT o.buyer_id), count(DISTINCT product_id) FROM order_items i "
        "LEFT JOIN order_headers o ON o.id = i.order_id WHERE seller_id IS NOT NULL GROUP BY 1").fetchall()}
    assert est.keys() == exact.keys()
    for k, (lines, b, p) in exact.items():
        assert est[k][0] == lines
        for e, x in ((est[k][1], b), (est[k][2], p)):
            assert abs(e - x) <= max(1, 0.05 * x)
    q = {r.month: (r.lines, r.p50_cents, r.p90_cents, r.p99_cents)
         for r in sketches.order_value_quantiles(t.order_items, t.order_headers).collect()}
    vals = {}
    for m, v in con.execute("SELECT strftime(o.created_at, '%Y-%m'), CAST(quantity AS BIGINT) * unit_price_cents "
                            "FROM order_items i JOIN order_headers o ON o.id = i.order_id").fetchall():
        vals.setdefault(m, []).append(v)
    assert q.keys() == vals.keys()
    for m, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert q[m][0] == n
        for value, frac in zip(q[m][1:], (0.5, 0.9, 0.99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= max(1, 0.01 * n)
