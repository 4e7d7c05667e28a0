"""Behaviour figures of every scored device, built from its day scores and its GPS track."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import seconds_between, to_day, within_days
from fleetlens.functions.geo import great_circle_km
from fleetlens.functions.quality import MAX_CLEAN_SPEED, clean_speed, valid_coord
from fleetlens.functions.series import DEFAULT_CHUNK_SECONDS, with_previous
from fleetlens.plans.ingest import latest_versions
from fleetlens.sources.storage import publish, read_version, table_location
from fleetlens.sources.tables import Tables, table_query

BEHAVIOUR_TABLE = "device_behaviour_built"
MAX_LEG_SECONDS = 30 * 60


def driven_km(points: DataFrame, first_day: date, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``device_id, km_30d``: distance between consecutive clean readings since ``first_day``.

    Readings over 30 minutes apart, or so far apart that the device would have gone
    faster than 180 km/h, add nothing."""
    clean = within_days(points, first_day, None).where(valid_coord() & clean_speed())
    track = clean.select("device_id", "event_id", "gps_time", "latitude", "longitude").distinct()
    legs = with_previous(track, "device_id", ["gps_time", "event_id"], ["gps_time", "latitude", "longitude"],
                         chunk_seconds=chunk_seconds)
    seconds = seconds_between("gps_time", "prev_gps_time")
    driven = legs.select("device_id", seconds.alias("seconds"),
                         great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"))
    return driven.where(
        (F.col("seconds") > 0) & (F.col("seconds") <= MAX_LEG_SECONDS)
        & (F.col("km") * 3600 <= MAX_CLEAN_SPEED * F.col("seconds"))
    ).groupBy("device_id").agg(F.sum("km").alias("km_30d"))


@table_query
def behaviour_profile_build(tables: Tables, as_of_date: date | str | None = None, target: str | None = None,
                            chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Build the behaviour table (a new current version) and return it: per scored device
    its latest score, 7- and 30-day score means and alert totals, the distance driven in
    30 days, and alerts of each type per 100 km (null without a distance)."""
    day = to_day(as_of_date)

    def since(days: int, value: Column) -> Column:
        return F.when(F.col("score_date") >= F.lit(day - timedelta(days=days - 1)), value)

    def total(days: int, value: Column) -> Column:
        return F.coalesce(F.sum(since(days, value)), F.lit(0))

    score, alerts = F.col("current_score"), F.col("total_hb") + F.col("total_ha") + F.col("total_rt")
    kinds = {"braking": "total_hb", "accel": "total_ha", "cornering": "total_rt"}
    scored = latest_versions(tables.driver_daily_scores).groupBy("device_id").agg(
        F.max_by("current_score", "score_date").alias("score_today"),
        F.avg(since(7, score)).alias("score_7day_avg"), F.avg(since(30, score)).alias("score_30day_avg"),
        total(7, alerts).alias("total_alerts_7d"), total(30, alerts).alias("total_alerts_30d"),
        *[total(30, F.col(column)).alias(kind) for kind, column in kinds.items()],
    )
    km = F.coalesce("km_30d", F.lit(0.0))
    built = scored.join(driven_km(tables.gps_points, day - timedelta(days=29), chunk_seconds), "device_id", "left").select(
        "device_id", "score_today", "score_7day_avg", "score_30day_avg", "total_alerts_7d", "total_alerts_30d",
        km.alias("km_30d"), *[F.when(km > 0, F.col(kind) / km * 100).alias(f"{kind}_rate_per_100km") for kind in kinds],
    )
    folder = publish(built, table_location(tables.spark, BEHAVIOUR_TABLE, target, tables.source))
    return read_version(tables.spark, folder, built.schema)
