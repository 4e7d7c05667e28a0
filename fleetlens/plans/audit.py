"""The outside scoring held against the readings it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import utc_date
from fleetlens.plans.ingest import latest_versions
from fleetlens.plans.track import readings
from fleetlens.sources.tables import Tables, table_query

_CODES = {"hb": "HB", "ha": "HA", "rt": "RT"}


@table_query
def score_alert_audit(tables: Tables) -> DataFrame:
    """Per device and day with a score row or readings: alerts of each type as scored and as
    seen, and the ``finding``: ``unscored``, ``no_points``, ``match`` or ``differs``.

    Resent and replayed messages count once.  The side that a day lacks is null."""
    scored = latest_versions(tables.driver_daily_scores).select(
        "device_id", F.col("score_date").alias("day"), *(F.col(f"total_{c}").cast("long").alias(f"scored_{c}") for c in _CODES),
        F.lit(True).alias("scored"))
    seen = readings(tables.gps_points).groupBy("device_id", utc_date("gps_time").alias("day")).agg(
        *(F.count(F.when(F.col("alert") == code, 1)).alias(f"seen_{c}") for c, code in _CODES.items()))
    equal = F.lit(True)
    for c in _CODES:
        equal = equal & (F.col(f"scored_{c}") == F.col(f"seen_{c}"))
    finding = F.when(F.col("scored").isNull(), "unscored").when(F.col("seen_hb").isNull(), "no_points").when(equal, "match").otherwise("differs")
    return scored.join(seen, ["device_id", "day"], "full_outer").select(
        "device_id", "day", *(f"scored_{c}" for c in _CODES), *(f"seen_{c}" for c in _CODES), finding.alias("finding"))
