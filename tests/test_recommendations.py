"""Recommendations: whole lists of new, available products, better than chance, and by taste where buyers have one."""

import datetime as dt
import random

from bazaar.operators import recommendations
from bazaar.sources.snapshots import read_current
from bazaar.tables import load_tables
from tests.helpers import duck

HITS_SQL = """
WITH l AS (SELECT o.buyer_id, i.product_id, o.created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS past
           FROM order_items i JOIN order_headers o ON o.id = i.order_id WHERE o.buyer_id IS NOT NULL),
past AS (SELECT DISTINCT buyer_id, product_id FROM l WHERE past), later AS (SELECT DISTINCT buyer_id, product_id FROM l WHERE NOT past),
buyers AS (SELECT DISTINCT buyer_id FROM past),
open AS (SELECT buyer_id, p.id AS product_id FROM buyers, products p WHERE p.available AND NOT EXISTS (FROM past WHERE past.buyer_id = buyers.buyer_id AND past.product_id = p.id)),
chance AS (SELECT buyer_id, count(*) AS n, count(later.product_id) AS wanted FROM open LEFT JOIN later USING (buyer_id, product_id) GROUP BY 1)
SELECT (SELECT sum(least(n, 10)) FROM chance), (SELECT count(*) FROM r JOIN open USING (buyer_id, product_id)),
       (SELECT count(*) FROM r JOIN later USING (buyer_id, product_id)), (SELECT sum(wanted * least(n, 10) / n) FROM chance)
"""


def test_lists_are_whole_and_better_than_chance(spark, sf001, scratch_dir):
    rows = recommendations.recommend_products_job(spark, sf001, scratch_dir)
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "int", "bigint", "double"]
    found = rows.toPandas().sort_values(["buyer_id", "position"])
    con = duck(sf001)
    con.register("r", found)
    wanted, allowed, hits, by_chance = con.execute(HITS_SQL).fetchone()
    assert len(found) == len(found.drop_duplicates(["buyer_id", "product_id"])) == wanted == allowed
    assert (found.groupby("buyer_id").cumcount() + 1 == found.position).all()
    assert (found.groupby("buyer_id").score.diff().fillna(0) <= 0).all()
    assert hits >= 2 * by_chance
    assert read_current(spark, scratch_dir, "recommendation_ranking").count() == recommendations.TASTES * load_tables(spark, sf001).products.filter("available").count()


def _shop(spark, lines, n_products=40):
    """One order per line; `lines` are (buyer, product, time)."""
    products = spark.createDataFrame([(p, True) for p in range(n_products)], "id long, available boolean")
    headers = spark.createDataFrame([(i, b, at) for i, (b, _, at) in enumerate(lines)], "id long, buyer_id long, created_at timestamp")
    return products, headers, spark.createDataFrame([(i, p) for i, (_, p, _) in enumerate(lines)], "order_id long, product_id long")


def test_buyers_with_a_taste_get_products_of_that_taste(spark):
    # Made-up shop: even buyers only buy products 0 to 19, odd ones only 20 to 39, each in an order of their own and five never.
    draw = random.Random(1)
    lines = [(b, b % 2 * 20 + p, dt.datetime(2023, 6 + i // 3, 1 + i)) for b in range(60) for i, p in enumerate(draw.sample(range(20), 15))]
    found = recommendations.recommend_products(*_shop(spark, lines), per_buyer=5)
    assert found.trust > 0
    rows = found.rows.collect()
    of_taste = sum(row.product_id // 20 == row.buyer_id % 2 for row in rows)
    assert len(rows) == 60 * 5 and of_taste >= 0.8 * len(rows), of_taste  # 0.2 by chance: 5 of the 25 products new to a buyer


def test_few_products_and_no_history(spark):
    lines = [(1, p, dt.datetime(2023, 12, 1)) for p in (0, 1, 1, 3)] + [(None, 2, dt.datetime(2023, 1, 1)), (2, 2, dt.datetime(2024, 1, 1))]
    products, headers, items = _shop(spark, lines, n_products=5)
    assert [(r.buyer_id, r.position, r.product_id) for r in recommendations.recommend_products(products, headers, items).rows.orderBy("position").collect()] == [
        (1, 1, 2), (1, 2, 4)]
    assert recommendations.recommend_products(products, headers.limit(0), items).rows.isEmpty()
