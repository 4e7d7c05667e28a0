"""Device search by a typed id fragment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import clamp, recent
from fleetlens.sources.tables import Tables, table_query

MIN_QUERY_LENGTH = 3
SEARCH_COLUMNS = "device_id string, exact_match boolean, latest_score_date date, latest_created_at timestamp, " \
                 "risk_category string, last_updated timestamp"


@table_query
def device_search(tables: Tables, q: str = "0000", limit: int = 20, as_of: datetime | str | None = None) -> DataFrame:
    """Devices whose id contains ``q`` (trimmed, case-insensitive; ``%`` and ``_``
    act as wildcards) in the scores, the profiles or the last 30 days of points.

    Ranked exact match first, then most recently scored, then most recently
    profiled; ``limit`` clamped to 1-100.  A fragment shorter than 3 characters
    finds nothing.
    """
    limit = clamp(limit, 1, 100)
    q = (q or "").strip()
    if len(q) < MIN_QUERY_LENGTH:
        return tables.spark.createDataFrame([], SEARCH_COLUMNS)
    pattern = f"%{q}%"
    matches = F.col("device_id").ilike(pattern)
    scored = tables.driver_daily_scores.where(matches).groupBy("device_id").agg(
        F.max("score_date").alias("latest_score_date"), F.max("created_at").alias("latest_created_at"))
    profiled = tables.device_behaviour_profile.where(matches).select("device_id", "risk_category", "last_updated")
    seen = (recent(tables.gps_points, as_of, days=30).where(matches)
            .select("device_id").distinct())
    candidates = (scored.select("device_id").unionByName(profiled.select("device_id"))
                  .unionByName(seen).distinct())
    return (
        candidates.join(scored, "device_id", "left").join(profiled, "device_id", "left")
        .select("device_id", (F.col("device_id") == F.lit(q)).alias("exact_match"), "latest_score_date",
                "latest_created_at", "risk_category", "last_updated")
        .orderBy(F.col("exact_match").desc(), F.col("latest_score_date").desc_nulls_last(),
                 F.col("last_updated").desc_nulls_last(), F.col("device_id").asc())
        .limit(limit)
    )
