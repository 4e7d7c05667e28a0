"""Trip segmentation: split each device's clean readings into trips at idle gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.filters import for_device
from fleetlens.functions.clock import clamp, recent, seconds_between, utc_date
from fleetlens.functions.geo import cell
from fleetlens.functions.quality import clean_speed, valid_coord
from fleetlens.functions.rounding import round_half_up
from fleetlens.functions.series import CHUNK, DEFAULT_CHUNK_SECONDS, with_previous
from fleetlens.sources.tables import Tables, table_query

TRIP_GAP_SECONDS = 30 * 60


def segment_trips(points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trips of every device, one row per (device_id, trip_id).

    Readings are ordered by ``gps_time, event_id`` per device; a trip starts at the
    device's first reading and after every gap strictly longer than
    ``gap_seconds``; trips are numbered 1, 2, ... per device.

    Exact copies of a reading (a replayed message) are first collapsed into one
    row carrying their number, by an aggregate that combines map-side, so even a
    message copied very many times never fills one task; copies lie 0 seconds
    apart and never start a trip, so the trips are the same.  Trips are then
    summarised per time chunk ("pieces": a chunk holds the tail of the trip
    running into it and the trips starting in it), numbered with a running count
    over each device's pieces and merged.  Only the small piece table is ever
    grouped by device alone.  ``chunk_seconds`` sets the chunk length: shorter
    chunks spread a very busy device over more tasks.

    ``first_position`` and ``last_position`` are a trip's first and last reading with
    valid coordinates (null without one).
    """
    order = ["gps_time", "event_id"]
    distinct = points.groupBy("device_id", "event_id", "gps_time", "device_speed", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("_copies"))
    paired = with_previous(distinct, "device_id", order, ["gps_time"], chunk_seconds=chunk_seconds)
    starts = F.col("prev_gps_time").isNull() | (
        seconds_between("gps_time", "prev_gps_time") > F.lit(float(gap_seconds)))
    in_chunk = Window.partitionBy("device_id", CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = paired.withColumn("_local", F.sum(starts.cast("int")).over(in_chunk))
    # Structs compare field by field, so the least and greatest are the first and last in order.
    position = F.when(valid_coord(), F.struct(*order, "latitude", "longitude"))
    pieces = local.groupBy("device_id", CHUNK, "_local").agg(
        F.min("gps_time").alias("start_time"), F.max("gps_time").alias("end_time"),
        F.sum("_copies").alias("points"), F.sum(F.col("device_speed") * F.col("_copies")).alias("_speed_sum"),
        F.sum(F.when(F.col("device_speed").isNotNull(), F.col("_copies"))).alias("_speed_n"),
        F.max("device_speed").alias("max_speed"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.min(position).alias("first_position"), F.max(position).alias("last_position"),
    )
    # A piece with _local >= 1 begins a trip; _local = 0 continues the previous one.
    per_device = Window.partitionBy("device_id").orderBy(CHUNK, "_local").rowsBetween(Window.unboundedPreceding, 0)
    numbered = pieces.withColumn("trip_id", F.sum((F.col("_local") >= 1).cast("long")).over(per_device))
    return numbered.groupBy("device_id", "trip_id").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("points").alias("points"),
        round_half_up(F.sum("_speed_sum") / F.sum("_speed_n"), 2).alias("avg_speed"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.min("first_position").alias("first_position"), F.max("last_position").alias("last_position"),
    )


def _clean_readings(tables: Tables, as_of: datetime | str | None, device_id: str | None) -> DataFrame:
    """Readings of the last 30 days with a clean speed."""
    return recent(for_device(tables.gps_points, device_id), as_of, days=30).where(clean_speed()).select(
        "device_id", "event_id", "gps_time", "device_speed", "latitude", "longitude")


@table_query
def trip_candidates(tables: Tables, as_of: datetime | str | None = None, limit: int = 100,
                    device_id: str | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per device, trips of the last 30 days split at idle gaps over 30 minutes.

    Readings with a clean speed (0-180 km/h) dated ``as_of - 30 days`` or later
    (no upper bound) are used; coordinates are not checked, and null coordinates
    are skipped by the extent.  Keeps each device's ``limit`` newest trips
    (clamped to 1-500) by start time.
    """
    limit = clamp(limit, 1, 500)
    points = _clean_readings(tables, as_of, device_id)
    newest = Window.partitionBy("device_id").orderBy(F.col("start_time").desc(), F.col("trip_id").desc())
    return (
        segment_trips(points, chunk_seconds=chunk_seconds).withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= limit)
        .select("device_id", "trip_id", "start_time", "end_time", "points",
                "avg_speed", "max_speed", "min_lat", "max_lat", "min_lon", "max_lon")
    )


@table_query
def trip_day_summary(tables: Tables, as_of: datetime | str | None = None, device_id: str | None = None,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per device and UTC day of trip start over the last 30 days: trips started,
    driving seconds (sum of trip spans), points and the longest trip in seconds.
    Trips are those of ``trip_candidates`` (all of them, not only the newest)."""
    trips = segment_trips(_clean_readings(tables, as_of, device_id), chunk_seconds=chunk_seconds)
    span = seconds_between("end_time", "start_time")
    return trips.groupBy("device_id", utc_date("start_time").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(span).alias("driving_seconds"),
        F.sum("points").alias("points"),
        F.max(span).alias("longest_trip_seconds"),
    )


@table_query
def trip_flows(tables: Tables, as_of: datetime | str | None = None, device_id: str | None = None,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Recurring routes of the last 30 days: per pair of 0.01-degree cells in which trips
    start and end, their number, devices and mean duration in minutes.

    Trips are those of ``trip_candidates`` (all of them); one without any valid
    position is left out.  Direction matters, and both cells may be the same."""
    trips = segment_trips(_clean_readings(tables, as_of, device_id), chunk_seconds=chunk_seconds)
    return trips.where(F.col("first_position").isNotNull()).groupBy(
        cell("first_position.latitude", 2).alias("start_lat"), cell("first_position.longitude", 2).alias("start_lon"),
        cell("last_position.latitude", 2).alias("end_lat"), cell("last_position.longitude", 2).alias("end_lon"),
    ).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("device_id").alias("devices"),
        F.avg(seconds_between("end_time", "start_time") / 60).alias("avg_minutes"),
    )
