"""Recommend to every buyer ten products that they have not bought yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.ranking import positions_within
from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

AS_OF = "2024-01-01 00:00:00"  # UTC
PER_BUYER = 10
TASTES = 8         # groups of buyers who buy alike
TRAITS = 32        # classes of products by which buyers are compared
LESSON_DAYS = 91   # the last days of the history, which tell how much to trust the groups
TRUST = (0.0, 0.1, 0.2, 0.4, 0.6, 0.8, 0.95)


@dataclass
class Recommendations:
    rows: DataFrame     # buyer_id, position, product_id, score
    ranking: DataFrame  # taste, product_id, score, place: the learned order of the available products
    tastes: DataFrame   # buyer_id, taste
    trust: float        # share of a score that comes from the buyer's group, the rest being the product's overall share


def _bought(order_headers: DataFrame, order_items: DataFrame, as_of: Column) -> DataFrame:
    """Each buyer's products and the time of their first order for each."""
    orders = (order_headers.filter(F.col("buyer_id").isNotNull() & (F.col("created_at") < as_of))
              .select(F.col("id").alias("order_id"), "buyer_id", "created_at"))
    return order_items.join(orders, "order_id").groupBy("buyer_id", "product_id").agg(F.min("created_at").alias("since"))


def _traits(bought: DataFrame) -> DataFrame:
    """One vector of unit length per buyer: how many of their products fall into each class."""
    names = [f"trait_{i}" for i in range(TRAITS)]
    trait = F.pmod(F.xxhash64("product_id"), F.lit(TRAITS))
    counts = bought.groupBy("buyer_id").agg(*[F.count(F.when(trait == i, True)).alias(name) for i, name in enumerate(names)])
    return Normalizer(inputCol="counts", outputCol="traits").transform(VectorAssembler(inputCols=names, outputCol="counts").transform(counts)).select("buyer_id", "traits")


def _tastes(model: KMeansModel | None, bought: DataFrame) -> DataFrame:
    if model is None:
        return bought.select("buyer_id", F.lit(0).alias("taste")).distinct()
    return model.transform(_traits(bought)).select("buyer_id", "taste")


def _buyers_by_taste(bought: DataFrame, tastes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per product, its number of buyers in each group; and the groups' totals."""
    counts = bought.join(tastes, "buyer_id").groupBy("product_id").agg(*[F.count(F.when(F.col("taste") == g, True)).alias(f"n{g}") for g in range(TASTES)])
    totals = counts.agg(*[F.coalesce(F.sum(f"n{g}"), F.lit(0)) for g in range(TASTES)]).first()
    return counts.select("product_id", F.array(*[f"n{g}" for g in range(TASTES)]).alias("buyers")), list(totals)


def _shares(totals: list[int]) -> tuple[Column, Column]:
    """What share of the purchases the product in `buyers` has in the group `taste`, and overall."""
    own = F.get("buyers", F.col("taste")) / F.get(F.array(*[F.lit(float(max(n, 1))) for n in totals]), F.col("taste"))
    return own, F.aggregate("buyers", F.lit(0).cast("long"), lambda a, b: a + b) / F.lit(float(max(sum(totals), 1)))


def _trust(model: KMeansModel, older: DataFrame, newer: DataFrame) -> float:
    """The weight of the groups under which the newer purchases were most likely, given the older ones."""
    tastes = _tastes(model, older)
    counts, totals = _buyers_by_taste(older, tastes)
    own, overall = _shares(totals)
    rows = newer.join(tastes, "buyer_id").join(counts, "product_id").select(own.alias("own"), overall.alias("overall"))
    found = rows.agg(*[F.sum(F.log(F.col("own") * w + F.col("overall") * (1 - w))) for w in TRUST]).first()
    return 0.0 if found[0] is None else max(zip(found, TRUST), key=lambda pair: (pair[0], -pair[1]))[1]


def recommend_products(products: DataFrame, order_headers: DataFrame, order_items: DataFrame, as_of: str = AS_OF, per_buyer: int = PER_BUYER) -> Recommendations:
    """The products that each buyer with orders before `as_of` is most likely to order next, out of the available ones new to them.

    Buyers who buy alike form groups. A product's score is its share of the group's purchases, mixed with its share of
    all purchases as the last quarter of the history suggests: where groups foretell nothing, buyers get what sells best.
    Every group has one ranking of all products. A buyer's list is that ranking without what they own, and is found
    by counting owned products above each place, so the work grows with the order lines and not with buyers times products.
    """
    until = F.lit(as_of).cast("timestamp")
    bought = _bought(order_headers, order_items, until).checkpoint()
    recent = F.col("since") >= until - F.make_dt_interval(F.lit(LESSON_DAYS))
    older, newer = bought.filter(~recent), bought.filter(recent)
    model, trust = None, 0.0
    if not older.isEmpty():
        model = KMeans(k=TASTES, seed=1, maxIter=10, featuresCol="traits", predictionCol="taste").fit(_traits(older))
        trust = _trust(model, older, newer)

    tastes = _tastes(model, bought).checkpoint()
    counts, totals = _buyers_by_taste(bought, tastes)
    own, overall = _shares(totals)
    every = F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))).alias("taste")
    scored = (products.filter("available").select(F.col("id").alias("product_id"), every).join(counts, "product_id", "left")
              .select("taste", "product_id", F.coalesce(own * trust + overall * (1 - trust), F.lit(0.0)).alias("score")))
    ranking = positions_within(scored, ["taste"], [F.desc("score"), F.col("product_id")], "place")

    owned = bought.join(tastes, "buyer_id").join(ranking, ["taste", "product_id"]).select("buyer_id", "place")
    # The k-th new product comes after every owned one that has fewer than k new products above it.
    above = positions_within(owned, ["buyer_id"], [F.col("place")], "nth").select("buyer_id", (F.col("place") - F.col("nth")).alias("new_above"))
    skipped = above.filter(F.col("new_above") < per_buyer).groupBy("buyer_id").agg(
        F.array(*[F.count(F.when(F.col("new_above") < k, True)) for k in range(1, per_buyer + 1)]).alias("skipped"))
    nothing = F.array_repeat(F.lit(0).cast("long"), per_buyer)
    wanted = (tastes.join(skipped, "buyer_id", "left").select("buyer_id", "taste", F.posexplode(F.coalesce("skipped", nothing)).alias("at", "owned"))
              .select("buyer_id", "taste", (F.col("at") + 1).alias("position"), (F.col("at") + 1 + F.col("owned")).alias("place")))
    rows = wanted.join(ranking, ["taste", "place"]).select("buyer_id", "position", "product_id", "score")
    return Recommendations(rows, ranking, tastes, trust)


def recommend_products_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Recommendations for a table folder, published below `target` with the learned rankings and each buyer's group."""
    t = load_tables(spark, root)
    found = recommend_products(t.products, t.order_headers, t.order_items)
    return publish_tables(spark, {"recommendations": found.rows, "recommendation_ranking": found.ranking.withColumn("trust", F.lit(found.trust)),
                                  "buyer_tastes": found.tastes}, target)["recommendations"]
