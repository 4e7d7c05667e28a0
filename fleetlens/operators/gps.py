"""Per-device operators over GPS points: latest point, 30-day aggregates,
recent positions, alert timeline, map points, cleaned routes and bounding boxes.

Per-device "newest N" results use ``row_number() <= N`` over a window
partitioned by device; Catalyst plans this as a group limit that runs on each
input partition before the shuffle, so even a device holding a large share of
all rows sends at most N rows per partition across the network.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.filters import for_device
from fleetlens.functions.clock import clamp, recent, utc_date, within_days
from fleetlens.functions.quality import MAX_CLEAN_SPEED, alert_name, has_coord, known_alert, overspeed, valid_coord
from fleetlens.functions.rounding import round_half_up
from fleetlens.sources.tables import Tables, table_query

BBOX_MARGIN_DEG = 0.08
MAP_POINTS = 500
TIMELINE_POINTS = 200
# Route cleaning: a step larger than this in latitude or longitude is a jump ...
ROUTE_JUMP_DEG = 0.30
# ... and a step smaller than this in both is jitter.
ROUTE_JITTER_DEG = 0.00015



def newest_first(n: int, *, oldest: bool = False) -> Column:
    """``row_number`` per device by time (newest first unless ``oldest``), for ``<= n`` cuts."""
    if oldest:
        order = [F.col("gps_time").asc(), F.col("event_id").asc()]
    else:
        order = [F.col("gps_time").desc(), F.col("event_id").desc()]
    return F.row_number().over(Window.partitionBy("device_id").orderBy(*order))


def latest_point_rows(points: DataFrame, cols: list[str]) -> DataFrame:
    """Per device, ``cols`` of the row with the greatest (gps_time, event_id), as a
    partial aggregate (no per-device sort of the whole series)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("gps_time", "event_id"))
    return points.groupBy("device_id").agg(latest.alias("_p")).select("device_id", "_p.*")


@table_query
def device_latest_point(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Each device's latest GPS point (no time bound) with its speed and overspeed flag."""
    latest = latest_point_rows(for_device(tables.gps_points, device_id), ["gps_time", "device_speed"])
    return latest.select(
        "device_id",
        F.col("gps_time").alias("latest_time"),
        round_half_up("device_speed", 2).alias("avg_speed"),
        F.col("device_speed").alias("max_speed"),
        F.lit(1).alias("rows"),
        overspeed().alias("is_bad_speed"),
    )


def _last_30_days(tables: Tables, as_of, device_id: str | None) -> DataFrame:
    return recent(for_device(tables.gps_points, device_id), as_of, days=30)


@table_query
def device_gps_aggregate(tables: Tables, as_of: datetime | str | None = None,
                         device_id: str | None = None) -> DataFrame:
    """Per device, 30-day GPS aggregate: latest time and date, mean and max speed,
    rows and overspeed rows."""
    agg = _last_30_days(tables, as_of, device_id).groupBy("device_id").agg(
        F.max("gps_time").alias("latest_time"),
        round_half_up(F.avg("device_speed"), 2).alias("avg_speed"),
        F.max("device_speed").alias("max_speed"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(overspeed(), F.lit(1))).alias("bad_speed_rows"),
    )
    return agg.select("device_id", "latest_time", utc_date("latest_time").alias("latest_date"),
                      "avg_speed", "max_speed", "rows", "bad_speed_rows")


@table_query
def device_gps_quality(tables: Tables, as_of: datetime | str | None = None,
                       device_id: str | None = None) -> DataFrame:
    """Per device, 30-day GPS quality: rows, overspeed rows, moving rows, mean and
    max of speeds up to 180 km/h (negatives included), time span."""
    speed = F.col("device_speed")
    plausible = F.when(speed <= MAX_CLEAN_SPEED, speed)
    return _last_30_days(tables, as_of, device_id).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(overspeed(), F.lit(1))).alias("bad_speed_rows"),
        F.count(F.when((speed > 0) & (speed <= MAX_CLEAN_SPEED), F.lit(1))).alias("moving_rows"),
        round_half_up(F.avg(plausible), 2).alias("avg_speed"),
        F.max(plausible).alias("max_speed"),
        F.min("gps_time").alias("first_time"),
        F.max("gps_time").alias("last_time"),
    )


@table_query
def device_positions(tables: Tables, as_of: datetime | str | None = None, limit: int = 100,
                     device_id: str | None = None) -> DataFrame:
    """Per device, its ``limit`` newest valid positions of the last 30 days."""
    limit = clamp(limit, 1, 500)
    rows = _last_30_days(tables, as_of, device_id).where(valid_coord())
    return (rows.withColumn("_rank", newest_first(limit)).where(F.col("_rank") <= limit)
            .select("device_id", "event_id", "gps_time", "latitude", "longitude", "device_speed",
                    "orientation", "alert"))


@table_query
def alert_timeline(tables: Tables, as_of: datetime | str | None = None, device_id: str | None = None) -> DataFrame:
    """Per device, its 200 newest alert points of 7 days with type name and display
    text such as ``Harsh Braking — 43 km/h`` (speed rounded half to even)."""
    rows = recent(for_device(tables.gps_points, device_id), as_of, days=7).where(known_alert() & has_coord())
    speed = F.coalesce(F.col("device_speed"), F.lit(0.0))
    return (
        rows.withColumn("_rank", newest_first(TIMELINE_POINTS)).where(F.col("_rank") <= TIMELINE_POINTS)
        .select("device_id", "event_id", "gps_time", "latitude", "longitude", "alert",
                alert_name().alias("alert_name"), speed.alias("speed"))
        .withColumn("label", F.concat(F.col("alert_name"), F.lit(" — "),
                                      F.bround("speed", 0).cast("long").cast("string"), F.lit(" km/h")))
    )


def _map_rows(tables: Tables, as_of, day, device_id: str | None) -> DataFrame:
    """Map points per device with ``_rank`` in display order: the 500 oldest of a UTC
    day, or without a day the 500 newest of the last 24 hours."""
    rows = for_device(tables.gps_points, device_id).where(has_coord())
    if day is not None:
        rows = within_days(rows, day, day)
        rank = newest_first(MAP_POINTS, oldest=True)
    else:
        rows = recent(rows, as_of, hours=24)
        rank = newest_first(MAP_POINTS)
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= MAP_POINTS).withColumn(
        "speed", F.coalesce(F.col("device_speed"), F.lit(0.0)))


@table_query
def device_map(tables: Tables, as_of: datetime | str | None = None, day: date | str | None = None,
               device_id: str | None = None) -> DataFrame:
    """Per device, up to 500 points of one UTC day (oldest first) or of the last
    24 hours (newest first) for a map; coordinate ranges are not checked."""
    return _map_rows(tables, as_of, day, device_id).select(
        "device_id", "event_id", "gps_time", "latitude", "longitude", "speed")


def _keep_point(acc: Column, p: Column) -> Column:
    """Fold step of route cleaning: keep ``p`` unless it jumps from, or jitters
    around, the last kept point."""
    kept = acc["kept"]
    last = F.element_at(kept, -1)
    d_lat = F.abs(p["latitude"] - last["latitude"])
    d_lon = F.abs(p["longitude"] - last["longitude"])
    jump = (d_lat > ROUTE_JUMP_DEG) | (d_lon > ROUTE_JUMP_DEG)
    jitter = (d_lat < ROUTE_JITTER_DEG) & (d_lon < ROUTE_JITTER_DEG)
    drop = (F.size(kept) > 0) & F.coalesce(jump | jitter, F.lit(False))
    return F.struct(F.when(drop, kept).otherwise(F.concat(kept, F.array(p))).alias("kept"))


@table_query
def device_route(tables: Tables, as_of: datetime | str | None = None, day: date | str | None = None,
                 device_id: str | None = None) -> DataFrame:
    """Per device, its map points cleaned of jumps and jitter.

    Walking the map points in display order, the first point is always kept;
    a later point is dropped when its latitude or longitude differs from the last
    *kept* point by more than 0.30 degrees, or both differ by less than 0.00015;
    otherwise it is kept.  The walk depends on the last kept point, so it is a
    fold over each device's (at most 500) points, run as a native higher-order
    ``aggregate`` per device.
    """
    pts = _map_rows(tables, as_of, day, device_id)
    point = F.struct(F.col("_rank").alias("rank"), "gps_time", "latitude", "longitude", "speed")
    per_device = pts.groupBy("device_id").agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    start = F.struct(F.array().cast(per_device.schema["_pts"].dataType).alias("kept"))
    cleaned = per_device.select("device_id", F.aggregate("_pts", start, _keep_point)["kept"].alias("_kept"))
    return cleaned.select("device_id", F.posexplode("_kept").alias("_pos", "_p")).select(
        "device_id", (F.col("_pos") + 1).cast("int").alias("seq"), "_p.gps_time", "_p.latitude",
        "_p.longitude", "_p.speed")


@table_query
def device_bbox(tables: Tables, as_of: datetime | str | None = None, device_id: str | None = None) -> DataFrame:
    """Per device, the bounding box of its 30-day valid positions widened by 0.08 degrees."""
    return device_boxes(_last_30_days(tables, as_of, device_id).where(valid_coord()))


def device_boxes(valid_points: DataFrame) -> DataFrame:
    """Bounding box per device of ``valid_points`` widened by the margin."""
    m = F.lit(BBOX_MARGIN_DEG)
    return valid_points.groupBy("device_id").agg(
        (F.min("latitude") - m).alias("min_lat"), (F.max("latitude") + m).alias("max_lat"),
        (F.min("longitude") - m).alias("min_lon"), (F.max("longitude") + m).alias("max_lon"))
