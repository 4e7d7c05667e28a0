"""How many alerts each device will cause on its coming driving days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import to_day
from fleetlens.plans.ingest import latest_versions
from fleetlens.sources.tables import Tables, table_query

DEFAULT_CUTOFF = date(2025, 2, 3)


def device_rates(days: DataFrame) -> DataFrame:
    """``device_id, predicted``: expected alerts a day, and one row with a null id for devices
    that ``days(device_id, alerts)`` don't hold.

    A device's own mean is pulled towards the fleet's, the more so the fewer days it drove.
    How strongly is read from the days themselves: the variance from day to day within
    devices, divided by the variance between devices.
    """
    device = days.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("alerts").alias("mean"),
        F.coalesce(F.var_pop("alerts") * F.count(F.lit(1)), F.lit(0.0)).alias("apart"))
    fleet = device.agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("devices"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("fleet_mean"),
        F.sum("apart").alias("apart_within"), F.sum(F.col("n") * F.pow("mean", F.lit(2))).alias("squares"),
        F.sum(F.pow("n", F.lit(2))).alias("n_squares"))
    within = F.col("apart_within") / F.greatest(F.col("total") - F.col("devices"), F.lit(1))
    spread = F.col("squares") - F.col("total") * F.pow("fleet_mean", F.lit(2)) - (F.col("devices") - 1) * within
    between = spread / F.greatest(F.col("total") - F.col("n_squares") / F.col("total"), F.lit(1.0))
    # Days of the fleet's mean that each device is given; null if devices don't differ.
    fleet = fleet.select("fleet_mean", F.when(between > 0, within / between).alias("prior_days"))
    pulled = (F.col("n") * F.col("mean") + F.col("prior_days") * F.col("fleet_mean")) / (F.col("n") + F.col("prior_days"))
    # One row: a bounded broadcast.
    rates = device.crossJoin(F.broadcast(fleet)).select("device_id", F.coalesce(pulled, "fleet_mean").alias("predicted"))
    return rates.unionByName(fleet.select(F.lit(None).cast("string").alias("device_id"), F.col("fleet_mean").alias("predicted")))


@table_query
def alert_forecast(tables: Tables, cutoff: date | str | None = None) -> DataFrame:
    """Per device and scored day from ``cutoff`` on, the day's alerts and their forecast from
    the days before ``cutoff`` alone.  Without earlier days the forecast is 0."""
    first = F.lit(to_day(cutoff, DEFAULT_CUTOFF))
    days = latest_versions(tables.driver_daily_scores).select(
        "device_id", "score_date", (F.col("total_hb") + F.col("total_ha") + F.col("total_rt")).alias("alerts"))
    rates = device_rates(days.where(F.col("score_date") < first))
    fleet = rates.where("device_id is null").select(F.col("predicted").alias("fleet_mean"))
    return (
        days.where(F.col("score_date") >= first)
        .join(rates.where("device_id is not null"), "device_id", "left").crossJoin(F.broadcast(fleet))
        .select("device_id", "score_date", "alerts", F.coalesce("predicted", "fleet_mean", F.lit(0.0)).alias("predicted_alerts"))
    )
