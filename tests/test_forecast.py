"""Alert forecasts: better than the plain mean, and blind to what comes later."""

import os

from pyspark.sql import functions as F

from fleetlens.plans.forecast import alert_forecast, device_rates
from fleetlens.sources.tables import Tables
from tests.conftest import data_root


def test_forecast_beats_the_mean_of_earlier_days(spark):
    tables = Tables.parquet(spark, os.path.join(data_root(), "sf0.1"))
    out = alert_forecast(tables)
    earlier = alert_forecast(tables, cutoff="1900-01-01").where("score_date < '2025-02-03'")
    mean = earlier.agg(F.avg("alerts")).first()[0]
    row = out.agg(F.sqrt(F.avg(F.pow(F.col("alerts") - F.col("predicted_alerts"), F.lit(2)))).alias("own"),
                  F.sqrt(F.avg(F.pow(F.col("alerts") - mean, F.lit(2)))).alias("plain"), F.min("predicted_alerts").alias("least"),
                  F.count(F.when(F.col("predicted_alerts").isNull(), 1)).alias("nulls")).first()
    assert row["own"] < 0.98 * row["plain"] and row["least"] >= 0 and row["nulls"] == 0


def test_later_values_change_no_forecast(spark, odd_dir):
    tables = Tables.parquet(spark, odd_dir)
    scores = tables.driver_daily_scores
    later = F.col("score_date") >= F.lit("2025-02-03").cast("date")
    # Made-up later totals.
    changed = scores.withColumns({c: F.when(later, F.lit(999)).otherwise(F.col(c)) for c in ("total_hb", "current_score", "hb_low")})
    want, got = (
        {(r.device_id, r.score_date): r.predicted_alerts for r in alert_forecast(bundle).collect()}
        for bundle in (tables, Tables.of(spark, driver_daily_scores=changed)))
    assert want and want == got


def test_rates_are_pulled_towards_the_fleet(spark):
    days = [("often", 10)] * 50 + [("often", 12)] * 50 + [("seldom", 0), ("seldom", 2)] * 50 + [("new", 30)]
    rates = {r.device_id: r.predicted for r in device_rates(spark.createDataFrame(days, "device_id string, alerts int")).collect()}
    assert 10.9 < rates["often"] < 11.1 and 0.9 < rates["seldom"] < 1.2 and 20 < rates["new"] < 30
    same = {r.predicted for r in device_rates(spark.createDataFrame([("a", 3), ("b", 3)], "device_id string, alerts int")).collect()}
    assert same == {3.0}
    assert device_rates(spark.createDataFrame([], "device_id string, alerts int")).collect() == [(None, None)]
