"""Fleet-wide KPIs over daily scores, behaviour profiles and recent GPS points.

One-row results are single aggregates per table (each table scanned once) and
are combined with cross joins of one-row sides only.  Top-k results use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by
a merge, so no full sort of the input happens.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import clamp, days_before, recent, to_day, to_instant, utc_date, utc_hour, within_days
from fleetlens.functions.quality import alert_code, known_alert, overspeed, valid_coord
from fleetlens.functions.rounding import round_half_even, round_half_up
from fleetlens.sources.tables import Tables, table_query

DEFAULT_FROM_DATE = date(2025, 2, 1)
DEFAULT_TO_DATE = date(2025, 3, 2)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def latest_score_rows(scores: DataFrame) -> DataFrame:
    """Each device's latest score row: greatest score_date, then greatest
    updated_at with a null updated_at ranking first.  Rows that tie are exact
    copies.  A device has one score row per day (plus rare versions), so the
    per-device window stays small; Catalyst turns ``row_number() = 1`` into a
    group limit that runs before the shuffle."""
    w = Window.partitionBy("device_id").orderBy(
        F.col("score_date").desc(), F.col("updated_at").desc_nulls_first()
    )
    return scores.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


@table_query
def latest_devices(tables: Tables, limit: int = 12) -> DataFrame:
    """The most recently scored devices with their profile figures."""
    limit = clamp(limit, 1, 50)
    latest = (
        tables.driver_daily_scores.groupBy("device_id")
        .agg(F.max("score_date").alias("latest_score_date"), F.max("updated_at").alias("latest_score_update"))
    )
    order = [F.col("latest_score_date").desc_nulls_first(), F.col("latest_score_update").desc_nulls_last(),
             F.col("device_id").asc()]
    top = latest.orderBy(*order).limit(limit)
    profile = tables.device_behaviour_profile.select(
        "device_id", "risk_category", "score_today", "score_7day_avg", "last_updated")
    # At most 50 ids are broadcast, and only their profiles go on to the join.
    chosen = profile.join(F.broadcast(top.select("device_id")), "device_id", "left_semi")
    return (
        top.join(chosen, "device_id", "left")
        .select("device_id", "latest_score_date", "latest_score_update", "risk_category",
                "score_today", "score_7day_avg", "last_updated")
        .orderBy(*order)
    )


def _score_headline(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.countDistinct("device_id").alias("scored_devices"),
        round_half_up(F.avg("current_score"), 2).alias("avg_score"),
    )


@table_query
def fleet_overview(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """One-row headline: score rows, scored devices, mean score, critical devices,
    points of the last 24 hours and overspeed points among them."""
    critical = tables.device_behaviour_profile.agg(
        _count_if(F.col("risk_category") == "Critical").alias("critical_devices"))
    last_day = (
        recent(tables.gps_points, as_of, hours=24)
        .agg(F.count(F.lit(1)).alias("position_rows"), _count_if(overspeed()).alias("high_speed_rows"))
    )
    return _score_headline(tables.driver_daily_scores).crossJoin(critical).crossJoin(last_day)


def score_band(score: str = "current_score") -> F.Column:
    """Score band label; a null score falls in the lowest band."""
    s = F.col(score)
    return (F.when(s >= 90, "90-100").when(s >= 75, "75-89").when(s >= 50, "50-74")
            .when(s >= 25, "25-49").otherwise("0-24"))


@table_query
def score_bands(tables: Tables) -> DataFrame:
    """Daily score rows per score band."""
    return (tables.driver_daily_scores.groupBy(score_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("rows")))


@table_query
def risk_distribution(tables: Tables) -> DataFrame:
    """Per risk category as stored (null included): devices and mean scores."""
    return tables.device_behaviour_profile.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("devices"),
        round_half_up(F.avg("score_today"), 2).alias("avg_score_today"),
        round_half_up(F.avg("score_7day_avg"), 2).alias("avg_score_7d"),
        round_half_up(F.avg("score_30day_avg"), 2).alias("avg_score_30d"),
    )


@table_query
def gps_quality_24h(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """One-row GPS check of the last 24 hours: rows, overspeed rows, mean and max speed."""
    return recent(tables.gps_points, as_of, hours=24).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(overspeed()).alias("speed_gt_180_rows"),
        round_half_up(F.avg("device_speed"), 2).alias("avg_speed"),
        F.max("device_speed").alias("max_speed"),
    )


def _daily_score_sums(scores: DataFrame) -> DataFrame:
    return scores.groupBy("score_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("device_id").alias("devices"),
        round_half_up(F.avg("current_score"), 2).alias("avg_score"),
        F.sum("total_hb").alias("harsh_braking"),
        F.sum("total_ha").alias("harsh_acceleration"),
        F.sum("total_rt").alias("rash_turning"),
        F.sum("total_deductions").alias("total_deductions"),
    )


@table_query
def daily_trend(tables: Tables, days: int = 14) -> DataFrame:
    """Per score date: rows, devices, mean score and sums, for the ``days`` newest
    dates present (rows present, not calendar days)."""
    days = clamp(days, 1, 60)
    return _daily_score_sums(tables.driver_daily_scores).orderBy(F.col("score_date").desc()).limit(days)


@table_query
def daily_trend_chart(tables: Tables, days: int = 30) -> DataFrame:
    """Chart series of daily alert sums for the ``days`` newest score dates, oldest first."""
    days = clamp(days, 7, 60)
    newest = _daily_score_sums(tables.driver_daily_scores).orderBy(F.col("score_date").desc()).limit(days)
    return newest.select(
        "score_date",
        F.coalesce("harsh_braking", F.lit(0)).cast("long").alias("harsh_braking"),
        F.coalesce("harsh_acceleration", F.lit(0)).cast("long").alias("harsh_acceleration"),
        F.coalesce("rash_turning", F.lit(0)).cast("long").alias("cornering"),
    ).orderBy("score_date")


@table_query
def event_mix(tables: Tables) -> DataFrame:
    """Fleet totals of the three alert types over all daily scores, in one scan."""
    totals = tables.driver_daily_scores.agg(
        F.sum("total_hb").alias("hb"), F.sum("total_ha").alias("ha"), F.sum("total_rt").alias("rt"))
    return totals.select(F.expr(
        "stack(3, 'Harsh Braking', hb, 'Harsh Acceleration', ha, 'Rash Turning', rt) "
        "as (event_type, event_count)"
    )).orderBy(F.col("event_count").desc_nulls_first())


@table_query
def vehicle_mix(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Top 10 vehicle types by valid points of the last 7 days, with devices and mean speed."""
    vt = F.col("vehicle_type")
    points = recent(tables.gps_points, as_of, days=7).where(valid_coord())
    return (
        points.groupBy(F.when(vt.isNull() | (vt == ""), F.lit("unknown")).otherwise(vt).alias("vehicle_type"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("device_id").alias("devices"),
             round_half_up(F.avg("device_speed"), 2).alias("avg_speed"))
        .orderBy(F.col("rows").desc(), F.col("vehicle_type").asc())
        .limit(10)
    )


_LATEST_COLUMNS = ["device_id", "score_date", "current_score", "total_hb", "total_ha", "total_rt",
                   "total_deductions"]


@table_query
def top_risky_devices(tables: Tables) -> DataFrame:
    """The ten devices whose latest daily score is worst."""
    return (latest_score_rows(tables.driver_daily_scores).select(*_LATEST_COLUMNS)
            .orderBy(F.col("current_score").asc_nulls_last(), F.col("total_deductions").desc(),
                     F.col("device_id").asc())
            .limit(10))


@table_query
def top_safe_devices(tables: Tables) -> DataFrame:
    """The ten devices whose latest daily score is best (a null score ranks first)."""
    return (latest_score_rows(tables.driver_daily_scores).select(*_LATEST_COLUMNS)
            .orderBy(F.col("current_score").desc_nulls_first(), F.col("total_deductions").asc(),
                     F.col("device_id").asc())
            .limit(10))


@table_query
def quality_hotspots(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """The 15 devices sending the most impossible speeds (> 180 km/h) in 30 days."""
    bad = recent(tables.gps_points, as_of, days=30).where(overspeed())
    return (
        bad.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("bad_speed_rows"), F.max("device_speed").alias("max_speed"),
             F.max("gps_time").alias("latest_bad_gps_time"))
        .orderBy(F.col("bad_speed_rows").desc(), F.col("max_speed").desc(), F.col("device_id").asc())
        .limit(15)
    )


@table_query
def data_points_trend(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Per UTC day of the last 14 days: active devices and points, newest 14 days present."""
    rows = recent(tables.gps_points, as_of, days=14)
    return (
        rows.groupBy(utc_date("gps_time").alias("analytics_date"))
        .agg(F.countDistinct("device_id").alias("active_devices"), F.count(F.lit(1)).alias("total_points"))
        .orderBy(F.col("analytics_date").desc())
        .limit(14)
    )


@table_query
def hourly_distribution(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Alerts of the last 7 days by UTC hour of day; all 24 hours present."""
    alert = F.col("alert")
    counts = (
        recent(tables.gps_points, as_of, days=7).where(known_alert())
        .groupBy(utc_hour("gps_time").alias("hour"))
        .agg(_count_if(alert == "HB").alias("harsh_braking"),
             _count_if(alert == "HA").alias("harsh_acceleration"),
             _count_if(alert == "RT").alias("harsh_cornering"))
    )
    hours = tables.spark.range(24).select(F.col("id").cast("int").alias("hour"))
    # Both sides have at most 24 rows.
    return (
        hours.join(F.broadcast(counts), "hour", "left")
        .select("hour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("harsh_braking", "harsh_acceleration", "harsh_cornering")])
        .orderBy("hour")
    )


@table_query
def speed_distribution(tables: Tables, as_of: datetime | str | None = None,
                       alert_type: str | None = None) -> DataFrame:
    """Speed at alert in 10 km/h buckets (half to even) per alert type, last 7 days;
    ``alert_type`` (code or display name) keeps one type."""
    rows = recent(tables.gps_points, as_of, days=7).where(known_alert() & F.col("device_speed").between(0.0, 200.0))
    if alert_type is not None:
        rows = rows.where(F.col("alert") == alert_code(alert_type))
    bucket = (F.bround(F.col("device_speed") / 10.0, 0) * 10).cast("int")
    return (rows.groupBy("alert", bucket.alias("speed_bucket")).agg(F.count(F.lit(1)).alias("events"))
            .orderBy("alert", "speed_bucket"))


@table_query
def top_devices(tables: Tables, as_of_date: date | str | None = None, limit: int = 50) -> DataFrame:
    """Devices with most alerts over the last 31 score days, with their worst day score."""
    limit = clamp(limit, 5, 200)
    window = tables.driver_daily_scores.where(F.col("score_date") >= days_before(as_of_date, 30))
    per_device = window.groupBy("device_id").agg(
        F.sum("total_hb").cast("int").alias("harsh_braking"),
        F.sum("total_ha").cast("int").alias("harsh_acceleration"),
        F.sum("total_rt").cast("int").alias("harsh_cornering"),
        F.min("current_score").alias("current_score"),
    )
    total = (F.col("harsh_braking") + F.col("harsh_acceleration") + F.col("harsh_cornering")).alias("total_alerts")
    return (
        per_device.select("device_id", "harsh_braking", "harsh_acceleration", "harsh_cornering", total,
                          "current_score")
        .where(F.col("total_alerts") > 0)
        .orderBy(F.col("total_alerts").desc(), F.col("device_id").asc())
        .limit(limit)
    )


@table_query
def safe_drivers(tables: Tables, as_of: datetime | str | None = None, limit: int = 25) -> DataFrame:
    """Best-scoring or alert-free devices of the last 31 score days with their point activity.

    The ranking uses score figures only, so the ``limit`` devices are chosen first
    and the GPS table is then aggregated for those few devices alone (a broadcast
    semi-join of at most 100 ids).
    """
    limit = clamp(limit, 5, 100)
    as_of_date = to_day(to_instant(as_of)) if as_of is not None else None
    window = tables.driver_daily_scores.where(F.col("score_date") >= days_before(as_of_date, 30))
    per_device = window.groupBy("device_id").agg(
        F.avg("current_score").alias("_avg"),
        F.countDistinct("score_date").alias("active_days"),
        F.sum(F.col("total_hb") + F.col("total_ha") + F.col("total_rt")).cast("int").alias("total_alerts"),
    )
    chosen = (
        per_device.where((F.col("total_alerts") == 0) | (F.col("_avg") >= 85))
        .withColumn("avg_score", round_half_up("_avg", 1))
        .orderBy(F.col("avg_score").desc_nulls_first(), F.col("active_days").desc(), F.col("device_id").asc())
        .limit(limit)
        .drop("_avg")
    )
    points = (
        recent(tables.gps_points, as_of, days=30)
        .join(F.broadcast(chosen.select("device_id")), "device_id", "left_semi")
        .groupBy("device_id").agg(F.count(F.lit(1)).alias("gps_points"))
    )
    gps = F.coalesce(F.col("gps_points"), F.lit(0)).cast("long")
    return (
        chosen.join(points, "device_id", "left")
        .select("device_id", "avg_score", "active_days", "total_alerts", gps.alias("gps_points"),
                F.bround(gps / F.greatest(F.col("active_days"), F.lit(1)), 0).cast("long").alias("avg_daily_pts"))
        .orderBy(F.col("avg_score").desc_nulls_first(), F.col("active_days").desc(), F.col("device_id").asc())
    )


@table_query
def fleet_risk_distribution(tables: Tables) -> DataFrame:
    """Devices per known risk category in severity order."""
    cat = F.col("risk_category")
    rank = (F.when(cat == "Critical", 1).when(cat == "High", 2).when(cat == "Medium", 3)
            .when(cat == "Low", 4).otherwise(5))
    return (tables.device_behaviour_profile.where(cat.isNotNull()).groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("devices"))
            .withColumn("rank_order", rank.cast("int"))
            .orderBy("rank_order", "risk_category"))


@table_query
def avg_fleet_score(tables: Tables) -> DataFrame:
    """Fleet mean of the devices' 30-day average scores (unrounded)."""
    return tables.device_behaviour_profile.agg(F.avg("score_30day_avg").alias("avg_score"))


@table_query
def risk_counts(tables: Tables) -> DataFrame:
    """Device count per risk category as stored, unknown (null) included."""
    return (tables.device_behaviour_profile.groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("devices")).orderBy(F.col("devices").desc()))


@table_query
def daily_alerts_range(tables: Tables, from_date: date | str | None = None,
                       to_date: date | str | None = None) -> DataFrame:
    """Daily fleet sums of the three alert types for score dates in [from_date, to_date]."""
    first, last = to_day(from_date, DEFAULT_FROM_DATE), to_day(to_date, DEFAULT_TO_DATE)
    return (
        tables.driver_daily_scores.where(F.col("score_date").between(F.lit(first), F.lit(last)))
        .groupBy("score_date")
        .agg(F.sum("total_hb").alias("harsh_braking"), F.sum("total_ha").alias("harsh_acceleration"),
             F.sum("total_rt").alias("rash_turning"))
        .orderBy("score_date")
    )


@table_query
def density_heatmap(tables: Tables, from_date: date | str | None = None, to_date: date | str | None = None,
                    grid: DataFrame | None = None) -> DataFrame:
    """The 20,000 busiest 0.0001-degree cells over a UTC date range, from the daily grid
    roll-up (that of ``tables``, or a built table through ``grid=``) or else from the points."""
    first, last = to_day(from_date, DEFAULT_FROM_DATE), to_day(to_date, DEFAULT_TO_DATE)
    grid = grid if grid is not None else tables.grid
    if grid is not None:
        days = grid.where(F.col("analytics_date").between(F.lit(first), F.lit(last)))
        cells = days.groupBy("latitude_4dp", "longitude_4dp").agg(F.sum("points_count").alias("points"))
    else:
        cells = within_days(tables.gps_points, first, last).where(valid_coord()).groupBy(
            round_half_up("latitude", 4).alias("latitude_4dp"), round_half_up("longitude", 4).alias("longitude_4dp")
        ).agg(F.count(F.lit(1)).alias("points"))
    return cells.orderBy(
        F.col("points").desc(), F.col("latitude_4dp").asc(), F.col("longitude_4dp").asc()
    ).limit(20_000)


@table_query
def fleet_summary(tables: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Fleet KPI row: alert totals, 24-hour point volume, device counts, safe/risky
    split, alert rate per 1,000 points and speeds.

    Alert totals cover all score rows while points cover the last 24 hours; the
    "speed at alert" figures are over all of those points.
    """
    scores = tables.driver_daily_scores.agg(
        F.coalesce(F.sum("total_hb"), F.lit(0)).alias("harsh_braking"),
        F.coalesce(F.sum("total_ha"), F.lit(0)).alias("harsh_acceleration"),
        F.coalesce(F.sum("total_rt"), F.lit(0)).alias("harsh_cornering"),
        F.countDistinct("device_id").alias("total_devices"),
        F.coalesce(round_half_up(F.avg("current_score"), 2), F.lit(0.0)).alias("avg_score"),
    )
    risky_cat = F.lower(F.col("risk_category")).isin("high", "critical")
    profiles = tables.device_behaviour_profile.agg(
        _count_if(~F.coalesce(risky_cat, F.lit(False))).alias("safe_drivers"),
        _count_if(risky_cat).alias("risky_drivers"),
    )
    last_day = recent(tables.gps_points, as_of, hours=24).agg(
        F.count(F.lit(1)).alias("total_gps_points"),
        F.coalesce(round_half_up(F.avg("device_speed"), 2), F.lit(0.0)).alias("avg_speed_at_alert"),
        F.coalesce(F.max("device_speed"), F.lit(0.0)).alias("max_speed_at_alert"),
    )
    total = F.col("harsh_braking") + F.col("harsh_acceleration") + F.col("harsh_cornering")
    drivers = F.col("safe_drivers") + F.col("risky_drivers")
    return scores.crossJoin(profiles).crossJoin(last_day).select(
        total.cast("long").alias("total_alerts"),
        F.col("harsh_braking").cast("long").alias("harsh_braking"),
        F.col("harsh_acceleration").cast("long").alias("harsh_acceleration"),
        F.col("harsh_cornering").cast("long").alias("harsh_cornering"),
        "total_gps_points", "total_devices", "safe_drivers", "risky_drivers",
        F.when(drivers == 0, F.lit(0.0))
        .otherwise(round_half_even(F.try_divide(F.col("safe_drivers"), drivers) * 100, 1)).alias("safe_driver_pct"),
        F.when(F.col("total_gps_points") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.try_divide(total, F.col("total_gps_points")) * 1000, 1)).alias("alert_rate_per_1k"),
        "avg_speed_at_alert", "max_speed_at_alert", "avg_score",
    )
