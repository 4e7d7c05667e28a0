"""Approximate distinct counts and quantiles with stated error bounds.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), so partial results combine map-side and no group is ever gathered
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import utc_date
from fleetlens.sources.tables import Tables, table_query

DISTINCT_RSD = 0.01  # relative standard error of the distinct-count sketch (stated bound: 2%)
QUANTILE_ACCURACY = 1000  # rank error at most count / 1000


@table_query
def daily_active_devices_approx(tables: Tables) -> DataFrame:
    """Per UTC day: exact points and an approximate count of distinct devices,
    bounded to [1, points]."""
    per_day = tables.gps_points.groupBy(utc_date("gps_time").alias("analytics_date")).agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct("device_id", rsd=DISTINCT_RSD).alias("_estimate"))
    return per_day.select("analytics_date", "points",
                          F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("points")).alias("active_devices"))


@table_query
def fleet_score_quantiles_approx(tables: Tables) -> DataFrame:
    """Per score date: the count of non-null scores and approximate 50th, 75th and
    90th percentiles."""
    q = F.percentile_approx("current_score", [0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    per_day = tables.driver_daily_scores.groupBy("score_date").agg(
        F.count("current_score").alias("rows"), q.alias("_q"))
    return per_day.select("score_date", "rows", *[F.col("_q")[i].cast("double").alias(name)
                                                  for i, name in enumerate(("q50", "q75", "q90"))])
