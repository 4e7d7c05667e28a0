"""Declared schemas of the three inputs and of the tables the jobs build."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


GPS_POINTS = _schema(
    ("event_id", LongType(), False),
    ("device_id", StringType(), False),
    ("gps_time", TimestampType(), False),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
    ("device_speed", DoubleType(), True),
    ("orientation", DoubleType(), True),
    ("vehicle_type", StringType(), True),
    ("alert", StringType(), True),
    ("received_at", TimestampType(), False),
)

SEVERITY_COLUMNS = (
    "hb_critical", "hb_high", "hb_medium", "hb_low",
    "ha_high", "ha_medium", "ha_low",
    "rt_high", "rt_medium", "rt_low",
)

DRIVER_DAILY_SCORES = _schema(
    ("device_id", StringType(), False),
    ("score_date", DateType(), False),
    ("current_score", IntegerType(), True),
    ("total_hb", IntegerType(), False),
    ("total_ha", IntegerType(), False),
    ("total_rt", IntegerType(), False),
    *[(c, IntegerType(), True) for c in SEVERITY_COLUMNS],
    ("total_deductions", IntegerType(), False),
    ("created_at", TimestampType(), True),
    ("updated_at", TimestampType(), True),
)

DEVICE_BEHAVIOUR_PROFILE = _schema(
    ("device_id", StringType(), False),
    ("risk_category", StringType(), True),
    ("score_today", IntegerType(), True),
    ("score_7day_avg", DoubleType(), True),
    ("score_30day_avg", DoubleType(), True),
    ("total_alerts_7d", IntegerType(), False),
    ("total_alerts_30d", IntegerType(), False),
    ("braking_rate_per_100km", DoubleType(), True),
    ("accel_rate_per_100km", DoubleType(), True),
    ("cornering_rate_per_100km", DoubleType(), True),
    ("last_updated", TimestampType(), True),
)

# Analytic points table: the raw columns plus partition date and validity flags.
ANALYTIC_POINTS = StructType(
    list(GPS_POINTS.fields)
    + [
        StructField("gps_date", DateType(), False),
        StructField("valid_coord", BooleanType(), False),
        StructField("clean_speed", BooleanType(), False),
    ]
)

INPUTS = {
    "gps_points": GPS_POINTS,
    "driver_daily_scores": DRIVER_DAILY_SCORES,
    "device_behaviour_profile": DEVICE_BEHAVIOUR_PROFILE,
}
