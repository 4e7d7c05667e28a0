"""Figures the dashboards derive for display, as columns: day classes, score
grades, severity shares, safe/risky split and route end points."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.rounding import round_half_even, round_half_up
from fleetlens.operators.fleet import latest_score_rows
from fleetlens.operators.gps import device_route
from fleetlens.operators.scores import device_daily_alerts
from fleetlens.sources.schemas import SEVERITY_COLUMNS
from fleetlens.sources.tables import Tables, table_query


@table_query
def day_safety_class(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Each of a device's 30 newest score rows classed by its alert count:
    0 safe, 1-3 mild, 4 or more bad."""
    days = device_daily_alerts(tables, device_id=device_id)
    alerts = F.col("harsh_braking") + F.col("harsh_acceleration") + F.col("cornering")
    return days.select("device_id", "score_date", alerts.alias("alerts")).withColumn(
        "day_class", F.when(F.col("alerts") == 0, "safe").when(F.col("alerts") <= 3, "mild").otherwise("bad"))


def grade(score: str = "score_30day_avg") -> F.Column:
    """Colour grade of a score: >= 85 green, >= 70 yellow, >= 50 orange, else red; null stays null."""
    s = F.col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 85, "green").when(s >= 70, "yellow")
            .when(s >= 50, "orange").otherwise("red"))


@table_query
def score_grade(tables: Tables) -> DataFrame:
    """Colour grade of each profile's 30-day average score."""
    return tables.device_behaviour_profile.select("device_id", "score_30day_avg", grade().alias("grade"))


@table_query
def severity_breakdown(tables: Tables) -> DataFrame:
    """Per device, its latest day's ten severity counts as rows, each with its share
    of the largest of the ten (at least 1), in percent."""
    latest = latest_score_rows(tables.driver_daily_scores).select(
        "device_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in SEVERITY_COLUMNS])
    pairs = ", ".join(f"'{c[:2].upper()}', '{c[3:]}', {c}" for c in SEVERITY_COLUMNS)
    rows = latest.select(
        "device_id", F.greatest(F.lit(1), *[F.col(c) for c in SEVERITY_COLUMNS]).alias("_largest"),
        F.expr(f"stack({len(SEVERITY_COLUMNS)}, {pairs}) as (alert_type, tier, count)"))
    return rows.select("device_id", "alert_type", "tier", F.col("count").cast("int").alias("count"),
                       round_half_up(F.col("count") / F.col("_largest") * 100, 1).alias("pct"))


@table_query
def driver_split_pct(tables: Tables) -> DataFrame:
    """Safe and risky shares of profiled devices; risky = category 'high' or
    'critical' in any case (not trimmed), safe = all others, unknown included."""
    risky = F.coalesce(F.lower(F.col("risk_category")).isin("high", "critical"), F.lit(False))
    counts = tables.device_behaviour_profile.agg(
        F.count(F.when(~risky, F.lit(1))).alias("safe"), F.count(F.when(risky, F.lit(1))).alias("risky"))
    rows = counts.select(F.expr("stack(2, 'safe', safe, 'risky', risky) as (group, devices)"),
                         (F.col("safe") + F.col("risky")).alias("_all"))
    return rows.select(
        "group", "devices",
        F.when(F.col("_all") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.try_divide(F.col("devices"), F.col("_all")) * 100, 1)).alias("pct"))


@table_query
def route_endpoints(tables: Tables, as_of: datetime | str | None = None, day: date | str | None = None) -> DataFrame:
    """Per device route with at least two kept points: first and last point, point
    count and bounds."""
    route = device_route(tables, as_of=as_of, day=day)
    return (
        route.groupBy("device_id").agg(
            F.min_by("latitude", "seq").alias("start_lat"), F.min_by("longitude", "seq").alias("start_lon"),
            F.max_by("latitude", "seq").alias("end_lat"), F.max_by("longitude", "seq").alias("end_lon"),
            F.count(F.lit(1)).alias("points"),
            F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
        .where(F.col("points") >= 2)
    )
