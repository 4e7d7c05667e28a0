"""Table-building jobs: loads, roll-ups, hotspot summary and export."""

import json
import os

import duckdb

from fleetlens.plans import export
from fleetlens.plans.views import device_full_analysis, device_summary, driver_score


def test_normalized_export(spark, odd_dir, scratch_dir):
    out = export.normalized_export(spark, odd_dir, target=os.path.join(scratch_dir, "export"))
    types = dict(out.dtypes)
    assert types["gps_time"] == "string" and types["latitude"] == "double"
    sample = out.where("gps_time IS NOT NULL").first()
    assert sample["gps_time"][10] == "T"


def test_composite_views_run(spark, small_dir):
    summary = device_summary(spark, small_dir)
    assert summary.count() >= 1
    assert summary.where("total_alerts IS NULL OR harsh_braking IS NULL").count() == 0
    assert driver_score(spark, small_dir).count() >= 1
    full = device_full_analysis(spark, small_dir, days=30)
    assert {"daily_history", "alert_totals", "fleet_comparison", "score_stats", "activity_calendar",
            "gps_quality"} <= set(full.columns)
    assert full.count() >= 1


def test_driver_score_holds_the_filled_rows_oldest_first(spark, odd_dir):
    from fleetlens.operators import scores

    merged = {r["device_id"]: r for r in driver_score(spark, odd_dir).collect()}
    filled = {}
    for r in scores.driver_daily_scores_filled(spark, odd_dir).collect():
        filled.setdefault(r["device_id"], []).append(tuple(r)[1:])
    for device, rows in filled.items():
        days = [tuple(d) for d in merged[device]["daily"]]
        assert sorted(days, key=lambda d: d[0]) == days
        assert sorted(days) == sorted(rows)
    profiled = {r["device_id"] for r in scores.driver_profile(spark, odd_dir).collect()}
    assert set(merged) == profiled | set(filled)


def test_full_analysis_parts_match_their_queries(spark, odd_dir):
    from fleetlens.operators import gps, scores

    full = {r["device_id"]: r for r in device_full_analysis(spark, odd_dir, days=30).collect()}
    for r in scores.device_alert_totals(spark, odd_dir, days=30).collect():
        assert tuple(full[r["device_id"]]["alert_totals"]) == tuple(r)[1:]
    for r in gps.device_gps_quality(spark, odd_dir).collect():
        assert tuple(full[r["device_id"]]["gps_quality"]) == tuple(r)[1:]
    for r in scores.device_score_stats(spark, odd_dir, days=30).collect():
        assert tuple(full[r["device_id"]]["score_stats"]) == tuple(r)[1:]


def test_normalize_output_types_and_iso_text(spark):
    from datetime import date, datetime
    from decimal import Decimal

    from fleetlens.plans.export import normalize_output

    # made-up values
    df = spark.createDataFrame(
        [(Decimal("1.50"), date(2025, 3, 1), datetime(2025, 3, 1, 8, 0, 0), datetime(2025, 3, 1, 8, 0, 0, 250000),
          (Decimal("2.25"), date(2025, 1, 2)), [datetime(2025, 1, 1)])],
        "d decimal(10,2), day date, t timestamp, tf timestamp, s struct<x: decimal(10,2), y: date>, "
        "a array<timestamp>")
    row = normalize_output(df).first()
    assert row["d"] == 1.5 and row["day"] == "2025-03-01"
    assert row["t"] == "2025-03-01T08:00:00" and row["tf"] == "2025-03-01T08:00:00.250000"
    assert row["s"]["x"] == 2.25 and row["s"]["y"] == "2025-01-02"
    assert row["a"] == ["2025-01-01T00:00:00"]
