"""The product summary, refreshed month by month, equals one built from scratch."""

from pathlib import Path

import pytest

from bazaar.operators import summaries
from bazaar.sources.snapshots import read_current
from bazaar.tables import load_tables
from tests.helpers import _norm, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshes_equal_a_rebuild(spark, data_root, scratch_dir, folder):
    root = f"{data_root}/{folder}"
    found = {(r.month, r.product_id): tuple(map(_norm, r))[2:] for r in summaries.refresh_product_summaries_job(spark, root, scratch_dir).collect()}
    want = {row[:2]: tuple(map(_norm, row))[2:] for row in duck(root).execute(summaries.PRODUCT_SUMMARIES_SQL).fetchall()}
    assert found.keys() == want.keys() and len({month for month, _ in found}) > 6
    for key, row in want.items():
        assert found[key][:-1] == row[:-1]
        assert abs(found[key][-1] - row[-1]) <= max(1, 0.05 * row[-1])


def test_a_refresh_opens_its_own_month_only(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    rows = summaries.product_arrivals(t.order_headers, t.order_items, t.product_review)
    rows.write.partitionBy("month").parquet(f"{scratch_dir}/arrivals")
    month = spark.read.parquet(f"{scratch_dir}/arrivals").filter("month = '2024-05'")
    scanned = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in scanned and "PushedFilters: []" in scanned


def test_a_refresh_stores_each_product_once(spark, scratch_dir):
    """Two months of made-up sales; the second one has news of product 2 only."""
    rows = "product_id long, lines int, units long, revenue_cents long, reviews int, rating_sum int, last_sold_at timestamp, buyer_id long"
    sale = lambda product, buyer: (product, 1, 2, 300, 0, 0, None, buyer)
    summaries.refresh_summary(spark, spark.createDataFrame([sale(1, 7), sale(2, 7)], rows), "2024-01", scratch_dir)
    changed = summaries.refresh_summary(spark, spark.createDataFrame([sale(2, 8)], rows), "2024-02", scratch_dir)
    assert [(r.month, r.product_id, r.lines, r.buyers_est) for r in summaries.displayed(changed).collect()] == [("2024-02", 2, 2, 2)]
    stored = {path.name for path in Path(scratch_dir).glob("v=2/attempt-*/*") if path.is_dir()}
    assert stored == {"summary"} and read_current(spark, scratch_dir, "summary").count() == 2
