"""Map-oriented operators: alert hotspot cells, the fleet risk map and the
daily point panels.

Hotspot cells are 0.01-degree cells per alert code over the last 3 days.  They
are computed from the points here; ``fleetlens.plans.rollups`` materialises the
same cells as the hotspot summary table, and every reader below also accepts
that table through ``summary=``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import clamp, recent, to_day, to_instant, utc_date, within_days
from fleetlens.functions.geo import cell
from fleetlens.functions.quality import alert_code, known_alert, valid_coord
from fleetlens.functions.rounding import round_half_up
from fleetlens.operators.fleet import DEFAULT_FROM_DATE, DEFAULT_TO_DATE
from fleetlens.operators.gps import latest_point_rows
from fleetlens.sources.tables import Tables, table_query

HOTSPOT_DAYS = 3
DEFAULT_MAP_FROM = datetime(2025, 2, 24)
DEFAULT_MAP_TO = datetime(2025, 3, 3)


def hotspot_cells(points: DataFrame, as_of=None) -> DataFrame:
    """Per alert code (HB/HA/RT) and 0.01-degree cell over the last 3 days:
    events and mean speed (1 decimal).  Null coordinates are out."""
    rows = recent(points, as_of, days=HOTSPOT_DAYS).where(known_alert() & valid_coord())
    return rows.groupBy("alert", cell("latitude", 2).alias("latitude"), cell("longitude", 2).alias("longitude")).agg(
        F.count(F.lit(1)).cast("int").alias("events"),
        round_half_up(F.avg("device_speed"), 1).alias("avg_speed"),
    )


def _cells(tables: Tables, as_of, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else hotspot_cells(tables.gps_points, as_of)


def top_cells(cells: DataFrame, limit: int) -> DataFrame:
    """Per alert, the ``limit`` cells with most events (ties by latitude, longitude)."""
    w = Window.partitionBy("alert").orderBy(F.col("events").desc(), F.col("latitude").asc(), F.col("longitude").asc())
    return cells.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")


@table_query
def fleet_hotspots(tables: Tables, as_of: datetime | str | None = None, limit: int = 200,
                   summary: DataFrame | None = None, alert_type: str | None = None) -> DataFrame:
    """Top hotspot cells per alert code (``limit`` clamped to 50-500); ``alert_type``
    (code or display name) keeps one code, which prunes the summary's partitions."""
    cells = _cells(tables, as_of, summary)
    if alert_type is not None:
        cells = cells.where(F.col("alert") == alert_code(alert_type))
    return top_cells(cells, clamp(limit, 50, 500))


@table_query
def hotspot_top20(tables: Tables, as_of: datetime | str | None = None,
                  summary: DataFrame | None = None) -> DataFrame:
    """The 20 busiest cells per alert code, as listed beside the hotspot map."""
    return top_cells(_cells(tables, as_of, summary), 20)


@table_query
def hotspot_bounds(tables: Tables, as_of: datetime | str | None = None,
                   summary: DataFrame | None = None) -> DataFrame:
    """Per alert, bounds of the shown cells (top 200), skipping cells on a 0 coordinate."""
    shown = top_cells(_cells(tables, as_of, summary), 200)
    return shown.where((F.col("latitude") != 0) & (F.col("longitude") != 0)).groupBy("alert").agg(
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))


@table_query
def hotspot_radius(tables: Tables, as_of: datetime | str | None = None,
                   summary: DataFrame | None = None) -> DataFrame:
    """Map circle radius per cell: 5 + sqrt(events / max(1, busiest cell of the alert)) x 18."""
    cells = _cells(tables, as_of, summary)
    busiest = cells.groupBy("alert").agg(F.max("events").alias("_max"))
    # One row per alert code: a bounded broadcast.
    return cells.join(F.broadcast(busiest), "alert").select(
        "alert", "latitude", "longitude", "events",
        (F.lit(5.0) + F.sqrt(F.col("events") / F.greatest(F.lit(1), F.col("_max"))) * 18).alias("radius"))


@table_query
def driver_risk_map(tables: Tables, from_ts: datetime | str | None = None,
                    to_ts: datetime | str | None = None) -> DataFrame:
    """Each device's latest valid position in [from_ts, to_ts] with its risk category
    and score (30-day average, 100 when unknown)."""
    first = to_instant(from_ts if from_ts is not None else DEFAULT_MAP_FROM)
    last = to_instant(to_ts if to_ts is not None else DEFAULT_MAP_TO)
    rows = within_days(tables.gps_points, first, last).where(
        F.col("gps_time").between(F.lit(first), F.lit(last)) & valid_coord())
    latest = latest_point_rows(rows, ["latitude", "longitude", "device_speed", "gps_time"])
    profile = tables.device_behaviour_profile.select("device_id", "risk_category", "score_30day_avg")
    return latest.join(profile, "device_id", "left").select(
        "device_id", "latitude", "longitude", "device_speed", "gps_time", "risk_category",
        F.coalesce(F.col("score_30day_avg"), F.lit(100.0)).alias("driver_score"))


@table_query
def alert_rate_map(tables: Tables, from_date: date | str | None = None, to_date: date | str | None = None) -> DataFrame:
    """Where driving is risky rather than merely busy: per 0.01-degree cell over a UTC date
    range, its valid points, alerts of each type and alerts per 1,000 points."""
    first, last = to_day(from_date, DEFAULT_FROM_DATE), to_day(to_date, DEFAULT_TO_DATE)
    codes = {"harsh_braking": "HB", "harsh_acceleration": "HA", "harsh_cornering": "RT"}
    cells = within_days(tables.gps_points, first, last).where(valid_coord()).groupBy(
        cell("latitude", 2).alias("latitude"), cell("longitude", 2).alias("longitude")
    ).agg(F.count(F.lit(1)).alias("points"),
          *[F.count(F.when(F.col("alert") == code, 1)).alias(name) for name, code in codes.items()])
    alerts = F.col("harsh_braking") + F.col("harsh_acceleration") + F.col("harsh_cornering")
    return cells.withColumn("alert_rate_per_1k", alerts / F.col("points") * 1000)


def grid_cells(points: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Daily 0.0001-degree grid of valid points: (analytics_date, latitude_4dp,
    longitude_4dp, points_count), optionally for a UTC date range only."""
    rows = points.where(valid_coord())
    if from_date is not None or to_date is not None:
        rows = within_days(rows, from_date, to_date)
    return rows.groupBy(utc_date("gps_time").alias("analytics_date"), cell("latitude", 4).alias("latitude_4dp"),
                        cell("longitude", 4).alias("longitude_4dp")).agg(F.count(F.lit(1)).alias("points_count"))


def daily_counts(points: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Points per UTC day of gps_time: (date, points_received)."""
    rows = points
    if from_date is not None or to_date is not None:
        rows = within_days(rows, from_date, to_date)
    return rows.groupBy(utc_date("gps_time").alias("date")).agg(F.count(F.lit(1)).alias("points_received"))


@table_query
def points_analyzed_by_day(tables: Tables, from_date: date | str | None = None, to_date: date | str | None = None,
                           grid: DataFrame | None = None) -> DataFrame:
    """Valid points per UTC day in [from_date, to_date], from the daily grid roll-up
    (that of ``tables``, or a built table through ``grid=``, else derived from the points)."""
    first, last = to_day(from_date, DEFAULT_FROM_DATE), to_day(to_date, DEFAULT_TO_DATE)
    grid = grid if grid is not None else tables.grid
    if grid is None:
        grid = grid_cells(tables.gps_points, first, last)
    return (grid.where(F.col("analytics_date").between(F.lit(first), F.lit(last)))
            .groupBy("analytics_date").agg(F.sum("points_count").alias("points")).orderBy("analytics_date"))


@table_query
def points_received_by_day(tables: Tables, from_date: date | str | None = None, to_date: date | str | None = None,
                           metrics: DataFrame | None = None) -> DataFrame:
    """All points per UTC day in [from_date, to_date], from the daily metrics roll-up
    (those of ``tables``, or a built table through ``metrics=``, else derived from the points)."""
    first, last = to_day(from_date, DEFAULT_FROM_DATE), to_day(to_date, DEFAULT_TO_DATE)
    metrics = metrics if metrics is not None else tables.daily_counts
    if metrics is None:
        metrics = daily_counts(tables.gps_points, first, last)
    return (metrics.where(F.col("date").between(F.lit(first), F.lit(last)))
            .groupBy("date").agg(F.sum("points_received").alias("points_received")).orderBy("date"))
