"""Key lookups against reference SQL."""

import pytest

from bazaar.operators import lookups
from tests.helpers import assert_same, duck

CASES = [(lookups.lookup_stock_job, lookups.LOOKUP_STOCK_SQL), (lookups.lookup_reviews_job, lookups.LOOKUP_REVIEWS_SQL),
         (lookups.lookup_authored_reviews_job, lookups.LOOKUP_AUTHORED_REVIEWS_SQL), (lookups.lookup_wishes_job, lookups.LOOKUP_WISHES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root), sql) > 0
