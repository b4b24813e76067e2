"""Forecast how many units of each product will be ordered in the coming quarter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.snapshots import publish_tables
from bazaar.tables import load_tables

AS_OF = "2024-01-01 00:00:00"  # UTC
HORIZON_DAYS = 91
LESSONS = 4  # past quarters whose units, forecast from what came before them, teach the model
FEATURES = ["last", "year", "lifetime", "level"]


@dataclass
class Forecast:
    units: DataFrame    # product_id, units_forecast
    model: DataFrame    # feature, weight
    quality: DataFrame  # squared errors of the forecast and of two naive ones, where the horizon has lines


def _sold(order_items: DataFrame, order_headers: DataFrame, as_of: Column) -> DataFrame:
    """Units per product and quarter counted back from `as_of`: 0 is the last one before it, -1 the horizon."""
    quarter = F.floor((F.unix_micros(as_of) - F.unix_micros("created_at") - 1) / F.lit(HORIZON_DAYS * 86_400_000_000)).cast("int")
    orders = order_headers.select(F.col("id").alias("order_id"), quarter.alias("quarter")).filter("quarter >= -1")
    return order_items.join(orders, "order_id").groupBy("product_id", "quarter").agg(F.sum(F.col("quantity").cast("double")).alias("units"))


def _features(products: DataFrame, sold: DataFrame, now: int) -> DataFrame:
    """What is known of every product when quarter `now` is the last one: its units a quarter lately, over a year and
    over its whole history, and the mean over all products."""
    known = sold.filter(F.col("quarter") >= now)
    past = F.greatest(F.max("quarter") - now + 1, F.lit(1))
    totals = known.groupBy("product_id").agg(
        F.sum(F.when(F.col("quarter") == now, F.col("units"))).alias("last"), (F.sum(F.when(F.col("quarter") < now + 4, F.col("units"))) / 4).alias("year"),
        (F.sum("units") / past).alias("lifetime"))
    level = known.agg(F.coalesce(F.sum(F.when(F.col("quarter") == now, F.col("units"))), F.lit(0.0)).alias("all_units"))  # one row
    size = products.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("all_products"))  # one row
    return (products.select(F.col("id").alias("product_id")).join(totals, "product_id", "left").fillna(0.0, ["last", "year", "lifetime"])
            .join(F.broadcast(level)).join(F.broadcast(size)).withColumn("level", F.col("all_units") / F.col("all_products")).select("product_id", *FEATURES))


def forecast_demand(products: DataFrame, order_headers: DataFrame, order_items: DataFrame, as_of: str = AS_OF) -> Forecast:
    """Expected units of every product in the quarter from `as_of` on, by a linear model of its past sales.

    The model learns from earlier quarters, each forecast from what was known before it. Nothing from `as_of`
    on reaches it; later lines only serve to report its error. Lines are folded to one row per product and
    quarter once, and everything else works on those. Without any history the forecast is 0.
    """
    sold = _sold(order_items, order_headers, F.lit(as_of).cast("timestamp")).checkpoint()
    history = sold.filter("quarter >= 0")
    lessons = None
    for now in range(1, LESSONS + 1):
        outcome = history.filter(F.col("quarter") == now - 1).select("product_id", F.col("units").alias("label"))
        lesson = _features(products, history, now).join(outcome, "product_id", "left").fillna(0.0, ["label"])
        lessons = lesson if lessons is None else lessons.unionByName(lesson)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    weights = [0.0] * len(FEATURES)
    if not history.isEmpty():
        weights = [float(w) for w in LinearRegression(fitIntercept=False, regParam=0.01, solver="normal").fit(assemble.transform(lessons)).coefficients]
    expected = sum((F.col(name) * F.lit(weight) for name, weight in zip(FEATURES, weights)), F.lit(0.0))
    known = _features(products, history, 0).withColumn("units_forecast", F.greatest(expected, F.lit(0.0)))
    actual = sold.filter("quarter = -1").select("product_id", F.col("units").alias("actual"))
    error = lambda forecast: F.sum(F.pow(F.col(forecast) - F.col("actual"), 2))
    quality = (known.join(actual, "product_id", "left").fillna(0.0, ["actual"])
               .agg(error("units_forecast").alias("forecast_error"), error("last").alias("last_quarter_error"), error("level").alias("mean_error"), F.sum("actual").alias("units"))
               .filter("units > 0"))
    model = products.sparkSession.createDataFrame(list(zip(FEATURES, weights)), "feature string, weight double")
    return Forecast(known.select("product_id", "units_forecast"), model, quality)


def forecast_demand_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Forecast for a table folder; the forecast, the model and its errors are published together below `target`."""
    t = load_tables(spark, root)
    forecast = forecast_demand(t.products, t.order_headers, t.order_items)
    return publish_tables(spark, {"demand_forecast": forecast.units, "demand_model": forecast.model, "demand_quality": forecast.quality}, target)["demand_forecast"]
