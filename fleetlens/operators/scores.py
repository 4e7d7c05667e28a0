"""Per-device operators over daily scores and behaviour profiles.

All run for every device at once; an optional ``device_id`` narrows the result
to one device and Catalyst pushes that filter into the Parquet scan (also
through windows partitioned by ``device_id``).  A device has about one score row
per day, and every per-device window here keeps only the newest N rows, which
Spark limits on each input partition before the shuffle -- so even many copies
of one row never reach a single task whole.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.filters import for_device
from fleetlens.functions.clock import clamp, days_before
from fleetlens.functions.rounding import round_half_up
from fleetlens.sources.schemas import SEVERITY_COLUMNS
from fleetlens.sources.tables import Tables, table_query

SCORE_ROW_COLUMNS = ["device_id", "score_date", "current_score", "total_hb", "total_ha", "total_rt",
                     *SEVERITY_COLUMNS, "total_deductions"]



def newest_score_rows(scores: DataFrame, rows: int) -> DataFrame:
    """Each device's ``rows`` newest score rows: score_date desc, then updated_at
    desc with null first.  Rows present count, not calendar days, so copies and
    versions take places.  Adds ``_rank`` (1 = newest)."""
    w = Window.partitionBy("device_id").orderBy(F.col("score_date").desc(),
                                                F.col("updated_at").desc_nulls_first())
    return scores.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= rows)


def alerts_of_day() -> Column:
    """Alerts of a score row: harsh braking + acceleration + turning."""
    return F.col("total_hb") + F.col("total_ha") + F.col("total_rt")


@table_query
def device_profile(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Behaviour profile rows, all devices or one."""
    return for_device(tables.device_behaviour_profile, device_id)


@table_query
def device_score_summary(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per device: span and statistics of all its daily score rows and alert sums."""
    return for_device(tables.driver_daily_scores, device_id).groupBy("device_id").agg(
        F.min("score_date").alias("first_date"),
        F.max("score_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        round_half_up(F.avg("current_score"), 2).alias("avg_score"),
        F.min("current_score").alias("min_score"),
        F.max("current_score").alias("max_score"),
        F.sum("total_hb").alias("total_hb"),
        F.sum("total_ha").alias("total_ha"),
        F.sum("total_rt").alias("total_rt"),
        F.sum("total_deductions").alias("total_deductions"),
    )


@table_query
def device_daily_scores(tables: Tables, days: int = 30, device_id: str | None = None) -> DataFrame:
    """Per device, its ``days`` newest score rows (clamped 1-120) with all severities."""
    days = clamp(days, 1, 120)
    rows = newest_score_rows(for_device(tables.driver_daily_scores, device_id), days)
    return rows.select(*SCORE_ROW_COLUMNS)


@table_query
def device_daily_history(tables: Tables, days: int = 30, device_id: str | None = None) -> DataFrame:
    """Per device, its newest score rows with severities, as shown in the device
    analysis view (same rows as ``device_daily_scores``)."""
    return device_daily_scores(tables, days=days, device_id=device_id)


@table_query
def device_daily_alerts(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per device, the daily alert series of its 30 newest score rows, null as 0."""
    rows = newest_score_rows(for_device(tables.driver_daily_scores, device_id), 30)
    return rows.select(
        "device_id", "score_date",
        F.coalesce("total_hb", F.lit(0)).alias("harsh_braking"),
        F.coalesce("total_ha", F.lit(0)).alias("harsh_acceleration"),
        F.coalesce("total_rt", F.lit(0)).alias("cornering"),
    )


@table_query
def driver_daily_scores_filled(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per device, its 30 newest score rows with null severity counts shown as 0."""
    rows = newest_score_rows(for_device(tables.driver_daily_scores, device_id), 30)
    return rows.select(
        "device_id", "score_date", "current_score", "total_hb", "total_ha", "total_rt",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in SEVERITY_COLUMNS],
        "total_deductions",
    )


def _recent_scores(tables: Tables, as_of_date, days_back: int, device_id: str | None) -> DataFrame:
    return for_device(tables.driver_daily_scores, device_id).where(
        F.col("score_date") >= days_before(as_of_date, days_back))


@table_query
def device_alert_totals(tables: Tables, as_of_date: date | str | None = None, days: int = 30,
                        device_id: str | None = None) -> DataFrame:
    """Per device, severity, type and deduction sums and active days over the last
    ``days`` calendar days (``score_date >= as_of_date - (days - 1)``)."""
    days = clamp(days, 7, 90)
    rows = _recent_scores(tables, as_of_date, days - 1, device_id)
    sums = [F.sum(c).alias(c) for c in (*SEVERITY_COLUMNS, "total_hb", "total_ha", "total_rt", "total_deductions")]
    return rows.groupBy("device_id").agg(*sums, F.count(F.lit(1)).alias("active_days"))


@table_query
def device_score_stats(tables: Tables, as_of_date: date | str | None = None, days: int = 30,
                       device_id: str | None = None) -> DataFrame:
    """Per device: best, worst, mean, oldest and latest score and zero-score days over
    the last ``days`` calendar days.  Oldest and latest take the smallest score of
    the earliest and latest date."""
    days = clamp(days, 7, 90)
    rows = _recent_scores(tables, as_of_date, days - 1, device_id)
    per_day = rows.groupBy("device_id", "score_date").agg(
        F.max("current_score").alias("_best"),
        F.min("current_score").alias("_worst"),
        F.sum("current_score").alias("_sum"),
        F.count("current_score").alias("_scored"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("current_score") == 0, F.lit(1))).alias("_zero"),
    )
    return per_day.groupBy("device_id").agg(
        F.max("_best").alias("best_score"),
        F.min("_worst").alias("worst_score"),
        round_half_up(F.try_divide(F.sum("_sum"), F.sum("_scored")), 2).alias("avg_score"),
        F.min_by("_worst", "score_date").alias("oldest_score"),
        F.max_by("_worst", "score_date").alias("latest_score"),
        F.sum("_rows").alias("days"),
        F.sum("_zero").alias("zero_days"),
    )


@table_query
def device_activity_calendar(tables: Tables, as_of_date: date | str | None = None,
                             device_id: str | None = None) -> DataFrame:
    """Per score row of the last 30 days (``as_of_date - 29`` on): score and alerts."""
    rows = _recent_scores(tables, as_of_date, 29, device_id)
    return rows.select("device_id", "score_date", "current_score",
                       alerts_of_day().alias("alerts"))


@table_query
def device_days(tables: Tables, as_of_date: date | str | None = None, device_id: str | None = None) -> DataFrame:
    """Per score row since ``as_of_date - 30``: the day's alert count.  The column
    keeps the name ``gps_points`` used by the dashboards that read it."""
    rows = _recent_scores(tables, as_of_date, 30, device_id)
    return rows.select("device_id", "score_date", alerts_of_day().alias("gps_points"))


@table_query
def driver_profile(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Per profile: averages to 1 decimal and rates to 2 decimals (half away from zero)."""
    p = for_device(tables.device_behaviour_profile, device_id)
    return p.select(
        "device_id", "risk_category", "score_today",
        round_half_up("score_7day_avg", 1).alias("score_7day_avg"),
        round_half_up("score_30day_avg", 1).alias("score_30day_avg"),
        "total_alerts_7d", "total_alerts_30d",
        round_half_up("braking_rate_per_100km", 2).alias("braking_rate_per_100km"),
        round_half_up("accel_rate_per_100km", 2).alias("accel_rate_per_100km"),
        round_half_up("cornering_rate_per_100km", 2).alias("cornering_rate_per_100km"),
        "last_updated",
    )


@table_query
def device_fleet_comparison(tables: Tables, device_id: str | None = None) -> DataFrame:
    """Each device's row on the latest score date F against the fleet on F.

    Fleet figures are over all rows of F (copies and versions each count): mean
    score and deductions, continuous median and 75th percentile of non-null
    scores, and the row count.  ``percentile`` is the share of F rows with a
    non-null score strictly below the device's score, x100; 0 for a null score.

    The share comes from a score histogram (at most 101 distinct day scores) with
    a running count, joined back by score -- no quadratic comparison and no
    global sort of the rows.
    """
    scores = tables.driver_daily_scores
    last_day = scores.agg(F.max("score_date").alias("score_date"))
    day_rows = scores.join(F.broadcast(last_day), "score_date")  # one-row side
    fleet = day_rows.agg(
        round_half_up(F.avg("current_score"), 2).alias("fleet_avg_score"),
        round_half_up(F.avg("total_deductions"), 2).alias("fleet_avg_deductions"),
        F.percentile("current_score", 0.5).alias("fleet_median"),
        F.percentile("current_score", 0.75).alias("fleet_p75"),
        F.count(F.lit(1)).alias("fleet_devices"),
    )
    histogram = day_rows.where(F.col("current_score").isNotNull()).groupBy("current_score").agg(
        F.count(F.lit(1)).alias("_n"))
    below = histogram.select(
        "current_score",
        F.coalesce(F.sum("_n").over(Window.orderBy("current_score")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"),
    )
    device_rows = for_device(day_rows, device_id).select(
        "device_id", "score_date", F.col("current_score").alias("device_score"),
        F.col("total_deductions").alias("device_deductions"))
    return (
        device_rows.crossJoin(fleet)
        .join(F.broadcast(below), device_rows["device_score"] == below["current_score"], "left")
        .select(
            "device_id", "score_date", "device_score", "device_deductions", "fleet_avg_score",
            "fleet_avg_deductions", "fleet_median", "fleet_p75", "fleet_devices",
            F.when(F.col("device_score").isNull(), F.lit(0.0))
            .otherwise(round_half_up(F.try_divide(F.col("_below"), F.col("fleet_devices")) * 100, 1))
            .alias("percentile"),
        )
    )
