"""Composite per-device views: several operators joined on ``device_id``.

Every part is already one row (or one bounded array) per device and hash
partitioned by ``device_id``, so the joins line up on that partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import clamp, to_day, to_instant
from fleetlens.operators import gps, scores
from fleetlens.operators.scores import SCORE_ROW_COLUMNS
from fleetlens.sources.tables import Tables, table_query


def _merge(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "device_id", "full_outer")
    return out


@table_query
def device_summary(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per device: profile, all-time score sums and latest GPS point in one row.

    Alert totals count 0 when the device has no scores; ``is_safe_driver`` is true
    when the total is 0 (so also for a device without scores); speeds of a device
    without points show 0.
    """
    profile = scores.device_profile(tables, device_id=device_id).select(
        "device_id", "score_today", "risk_category", "score_7day_avg", "score_30day_avg")
    summary = scores.device_score_summary(tables, device_id=device_id).select(
        "device_id", "total_hb", "total_ha", "total_rt")
    latest = gps.device_latest_point(tables, device_id=device_id).select(
        "device_id", "latest_time", "avg_speed", "max_speed")
    merged = _merge([summary, latest, profile])
    hb, ha, rt = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("total_hb", "total_ha", "total_rt"))
    return merged.select(
        "device_id",
        F.col("latest_time").alias("last_seen"),
        (hb + ha + rt).alias("total_alerts"),
        hb.alias("harsh_braking"), ha.alias("harsh_acceleration"), rt.alias("harsh_cornering"),
        F.coalesce(F.col("avg_speed"), F.lit(0.0)).alias("avg_speed"),
        F.coalesce(F.col("max_speed"), F.lit(0.0)).alias("max_speed"),
        ((hb + ha + rt) == 0).alias("is_safe_driver"),
        "score_today", "risk_category", "score_7day_avg", "score_30day_avg",
    )


@table_query
def driver_score(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per device: its rounded behaviour profile and its 30 newest daily score rows
    (null severities as 0) as an array, oldest first."""
    profile = scores.driver_profile(tables, device_id=device_id)
    daily = scores.driver_daily_scores_filled(tables, device_id=device_id)
    day_cols = [c for c in daily.columns if c != "device_id"]
    days = daily.groupBy("device_id").agg(
        F.array_sort(F.collect_list(F.struct(*day_cols))).alias("daily"))
    return _merge([profile, days])


@table_query
def device_full_analysis(tables: Tables, days: int = 30, as_of: datetime | str | None = None,
                         device_id: str | None = None) -> DataFrame:
    """Per device and look-back of ``days`` (7-90): daily history, alert totals,
    fleet comparison, score statistics, activity calendar and GPS quality.

    Row lists (history, calendar, the fleet comparison rows of the latest date) are
    arrays, the other parts structs.  Equal rows stand in a list once, with their number
    in ``copies``, so a list stays short however often a row was delivered.
    """
    days = clamp(days, 7, 90)
    instant = to_instant(as_of)
    as_of_date = to_day(instant)

    def as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("device_id", F.struct(*[c for c in df.columns if c != "device_id"]).alias(name))

    def as_array(df: DataFrame, name: str) -> DataFrame:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        cols = [c for c in rows.columns if c != "device_id"]
        return rows.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))

    history = scores.device_daily_history(tables, days=days, device_id=device_id)
    history = history.select(*SCORE_ROW_COLUMNS)
    parts = [
        as_array(history, "daily_history"),
        as_struct(scores.device_alert_totals(tables, as_of_date=as_of_date, days=days, device_id=device_id),
                  "alert_totals"),
        as_array(scores.device_fleet_comparison(tables, device_id=device_id), "fleet_comparison"),
        as_struct(scores.device_score_stats(tables, as_of_date=as_of_date, days=days, device_id=device_id),
                  "score_stats"),
        as_array(scores.device_activity_calendar(tables, as_of_date=as_of_date, device_id=device_id),
                 "activity_calendar"),
        as_struct(gps.device_gps_quality(tables, as_of=instant, device_id=device_id), "gps_quality"),
    ]
    return _merge(parts)
