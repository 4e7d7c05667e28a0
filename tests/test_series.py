from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from fleetlens.operators.trips import segment_trips


def _rows():
    # Made-up readings: one busy device, one sparse device, ties on time.
    base = datetime(2025, 1, 1)
    rows = []
    eid = 0
    for i in range(300):
        eid += 1
        rows.append(("busy", eid, base + timedelta(seconds=7 * i), float(i % 50)))
    for sec in (0, 0, 5, 4000, 4000, 90000):
        eid += 1
        rows.append(("sparse", eid, base + timedelta(seconds=sec), float(sec % 7)))
    return rows


def test_segment_trips_equal_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "device_id string, event_id long, gps_time timestamp, v double")
    points = df.select("device_id", "event_id", "gps_time", F.col("v").alias("device_speed"),
                       F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    got = segment_trips(points, gap_seconds=20).select("device_id", "trip_id", "start_time", "end_time", "points")
    w = Window.partitionBy("device_id").orderBy("gps_time", "event_id")
    gap = F.unix_micros("gps_time") - F.unix_micros(F.lag("gps_time").over(w))
    flagged = df.withColumn("_new", F.coalesce(gap > 20_000_000, F.lit(True)).cast("long"))
    numbered = flagged.withColumn("trip_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = numbered.groupBy("device_id", "trip_id").agg(
        F.min("gps_time").alias("start_time"), F.max("gps_time").alias("end_time"), F.count(F.lit(1)).alias("points"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trips_do_not_depend_on_chunk_length(spark):
    df = spark.createDataFrame(_rows(), "device_id string, event_id long, gps_time timestamp, v double")
    points = df.select("device_id", "event_id", "gps_time", F.col("v").alias("device_speed"),
                       F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    results = [sorted(segment_trips(points, gap_seconds=20, chunk_seconds=c).collect()) for c in (5, 60, 86400)]
    assert results[0] == results[1] == results[2]
