"""Seller statements and the audit of totals against DuckDB."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import statements
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(statements.seller_statements_job, statements.SELLER_STATEMENTS_SQL), (statements.reconcile_totals_job, statements.RECONCILE_TOTALS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), duck(root), sql) > 50


def test_new_buyers_and_revenue_add_up(spark, sf001):
    rows = statements.seller_statements_job(spark, sf001)
    last = rows.groupBy("seller_id").agg(F.sum("revenue_cents").alias("whole"), F.max_by("revenue_to_date_cents", "month").alias("last"))
    assert last.filter("whole <> last").isEmpty()
