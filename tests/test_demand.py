"""The demand forecast beats naive ones on later orders, and never sees them."""

from pyspark.sql import functions as F

from bazaar.operators import demand
from bazaar.sources.snapshots import read_current
from bazaar.tables import load_tables


def test_forecast_beats_naive_ones(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.1"
    rows = demand.forecast_demand_job(spark, root, scratch_dir)
    assert rows.count() == load_tables(spark, root).products.count()
    assert rows.filter("units_forecast IS NULL OR isnan(units_forecast) OR units_forecast < 0 OR units_forecast > 1e9").isEmpty()
    quality = read_current(spark, scratch_dir, "demand_quality").collect()[0]
    assert quality.forecast_error <= 0.8 * min(quality.last_quarter_error, quality.mean_error)
    assert read_current(spark, scratch_dir, "demand_model").count() == len(demand.FEATURES)


def test_later_orders_do_not_matter(spark, sf0001):
    t = load_tables(spark, sf0001)
    later = t.order_headers.filter(F.col("created_at") >= F.lit(demand.AS_OF).cast("timestamp")).select(F.col("id").alias("order_id"))
    without = t.order_items.join(later, "order_id", "left_anti")
    whole, cut = ({row.product_id: round(row.units_forecast, 6) for row in demand.forecast_demand(t.products, t.order_headers, lines).units.collect()}
                  for lines in (t.order_items, without))
    assert whole == cut
    nothing = demand.forecast_demand(t.products, t.order_headers, t.order_items.limit(0))
    assert nothing.units.filter("units_forecast <> 0").isEmpty() and nothing.quality.isEmpty()
