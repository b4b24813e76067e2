import pytest

from bazaar.operators import catalog
from tests.helpers import assert_same, duck

CASES = [
    (catalog.catalog_with_rating_job, catalog.CATALOG_WITH_RATING_SQL),
    (catalog.featured_products_job, catalog.FEATURED_PRODUCTS_SQL),
    (catalog.top_k_expensive_job, catalog.TOP_K_EXPENSIVE_SQL),
    (catalog.search_products_job, catalog.SEARCH_PRODUCTS_SQL),
    (catalog.sort_catalog_job, catalog.SORT_CATALOG_SQL),
    (catalog.lookup_products_job, catalog.LOOKUP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql) > 0


def test_search_is_literal_and_case_blind(spark):
    products = spark.createDataFrame(
        [(1, "axb", 1.0, True), (2, "A_B lamp", 2.0, True), (3, "Oak Table", 3.0, True),
         (4, "oak chair", 4.0, None), (5, "100% wool", 5.0, True)],
        "id long, name string, price double, available boolean",
    ).selectExpr("id", "name", "cast(price as decimal(12,2)) price", "available")
    reviews = spark.createDataFrame([(3, 4), (3, 5)], "product_id long, rating int")
    rows = {(r.q, r.id, r.avg_rating) for r in catalog.search_products(products, reviews).collect()}
    assert rows == {("oak", 3, 4.5), ("A_B", 2, None), ("100%", 5, None)}


def test_sort_catalog_positions_and_pages(spark):
    products = spark.createDataFrame(
        [(i, f"item {i:03d}", float(i % 7), True) for i in range(1, 121)],
        "id long, name string, price double, available boolean",
    ).selectExpr("id", "name", "cast(price as decimal(12,2)) price", "available")
    reviews = spark.createDataFrame([(1, 1)], "product_id long, rating int")
    out = catalog.sort_catalog(products, reviews, ["price_low", "rating"]).collect()
    low = sorted((r.position, r.id, r.page) for r in out if r.sort == "price_low")
    assert [p for p, _, _ in low] == list(range(1, 121))
    assert low[0][1] == 7 and low[-1][2] == 3
    rating = sorted((r.position, r.id) for r in out if r.sort == "rating")
    assert rating[0] == (1, 1) and rating[1] == (2, 2)
