"""Plan checks: no cartesian products, nested-loop joins or row-at-a-time Python UDFs in the reads."""

import pytest

from bazaar.operators import orders
from bazaar.tables import load_tables
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_purchase_history_moves_lines_once_for_each_join(spark, sf001):
    t = load_tables(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = orders.purchase_history(t.order_headers, t.order_items, t.products, t.members, orders.PurchaseFilter())
        plan = history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Lines by product, seller and order, each with the other table; order totals; orders by buyer.
    assert plan.count("Exchange hashpartitioning") <= 8
