"""Ingest quality of the points feed: how late readings reach the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import seconds_between, utc_date
from fleetlens.sources.tables import Tables, table_query

LATE_SECONDS = 600  # a reading received more than 10 minutes after its time is late
QUANTILE_ACCURACY = 1000


@table_query
def receipt_delay_daily(tables: Tables) -> DataFrame:
    """Per UTC day of receipt: rows, late rows (received more than 10 minutes after
    ``gps_time``), rows dated after their receipt, and approximate median and 95th
    percentile of the delay in seconds (rank error at most 0.1% of the rows)."""
    delay = seconds_between("received_at", "gps_time")
    per_day = tables.gps_points.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > LATE_SECONDS, 1)).alias("late_rows"),
        F.count(F.when(delay < 0, 1)).alias("ahead_rows"),
        F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return per_day.select("received_date", "rows", "late_rows", "ahead_rows",
                          F.col("_q")[0].alias("p50_delay_seconds"), F.col("_q")[1].alias("p95_delay_seconds"))
