"""Checks of the source tables: rows that would spoil an analysis, and the spellings
under which alerts arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import seconds_between
from fleetlens.functions.quality import MAX_CLEAN_SPEED
from fleetlens.sources.tables import Tables, table_query

OLD_READING_SECONDS = 3 * 86_400
_WHITE_SPACE = " \t\n\x0b\f\r"


def _bad(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _report(counts: DataFrame, table_name: str, checks: list[str]) -> DataFrame:
    """One row per check from the one-row ``counts``, whose columns are ``rows`` and the checks."""
    lines = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col("rows"), F.col(c).alias("bad_rows")) for c in checks])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(lines))


@table_query
def data_quality_report(tables: Tables) -> DataFrame:
    """Rows of each source table and how many of them fail each of 12 checks.

    A row may fail several checks; a missing value fails only the checks for missing
    values.  Each table is read once, scores once more for devices without a profile."""
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("device_speed")
    points = {
        "missing_position": _bad(lat.isNull() | lon.isNull()),
        "bad_position": _bad(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)),
        "zero_position": _bad((lat == 0) & (lon == 0)),
        "missing_speed": _bad(speed.isNull()),
        "bad_speed": _bad(~speed.between(0.0, MAX_CLEAN_SPEED)),
        "future_time": _bad(F.col("gps_time") > F.col("received_at")),
        "old_time": _bad(seconds_between("received_at", "gps_time") > OLD_READING_SECONDS),
        "replay": F.count("event_id") - F.countDistinct("event_id"),
    }
    scores = {
        "missing_score": _bad(F.col("current_score").isNull()),
        "replaced_version": F.count(F.lit(1)) - F.countDistinct(F.struct("device_id", "score_date")),
    }
    risk = F.lower(F.btrim("risk_category", F.lit(_WHITE_SPACE)))
    profiles = {"unknown_risk": _bad(risk.isNull() | ~risk.isin("low", "medium", "high", "critical"))}

    def count(table: DataFrame, checks: dict[str, Column]) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("rows"), *[value.alias(name) for name, value in checks.items()])

    without_profile = (
        tables.driver_daily_scores.where("device_id is not null").groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
        .join(tables.device_behaviour_profile.select("device_id"), "device_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("no_profile"))
    )
    return (
        _report(count(tables.gps_points, points), "gps_points", list(points))
        .union(_report(count(tables.driver_daily_scores, scores).crossJoin(without_profile), "driver_daily_scores",
                       [*scores, "no_profile"]))
        .union(_report(count(tables.device_behaviour_profile, profiles), "device_behaviour_profile", list(profiles)))
    )


@table_query
def alert_spellings(tables: Tables) -> DataFrame:
    """Every spelling of an alert in the points with its code, type name and rows.

    White space around a spelling and its case do not matter.  A spelling of no known
    type has no code and keeps its own text as type."""
    text = F.btrim("alert", F.lit(_WHITE_SPACE))
    plain = F.lower(text)
    types = [
        ("HB", "harsh_braking", plain.contains("brak") | (plain == "hb")),
        ("HA", "harsh_acceleration", plain.contains("accel") | (plain == "ha")),
        ("RT", "harsh_cornering", plain.contains("turn") | plain.contains("corner") | (plain == "rt")),
    ]
    code = F.coalesce(*[F.when(fits, code) for code, _, fits in types])
    name = F.coalesce(*[F.when(fits, name) for _, name, fits in types], text)
    found = tables.gps_points.where("alert is not null").groupBy("alert").agg(F.count(F.lit(1)).alias("rows"))
    return found.select("alert", code.alias("alert_code"), name.alias("alert_type"), "rows")
