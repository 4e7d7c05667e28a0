"""Each query against its independent DuckDB statement, on the small tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from fleetlens.duckdb_sql import query_sql
from fleetlens.operators import checks, density, display, fleet, gps, maps, scores, search, trips
from fleetlens.plans import audit, behaviour, views
from tests.compare import assert_same_rows

QUERIES = {
    "latest_devices": fleet.latest_devices,
    "fleet_overview": fleet.fleet_overview,
    "score_bands": fleet.score_bands,
    "risk_distribution": fleet.risk_distribution,
    "gps_quality_24h": fleet.gps_quality_24h,
    "daily_trend": fleet.daily_trend,
    "daily_trend_chart": fleet.daily_trend_chart,
    "event_mix": fleet.event_mix,
    "vehicle_mix": fleet.vehicle_mix,
    "top_risky_devices": fleet.top_risky_devices,
    "top_safe_devices": fleet.top_safe_devices,
    "quality_hotspots": fleet.quality_hotspots,
    "data_points_trend": fleet.data_points_trend,
    "hourly_distribution": fleet.hourly_distribution,
    "speed_distribution": fleet.speed_distribution,
    "top_devices": fleet.top_devices,
    "safe_drivers": fleet.safe_drivers,
    "fleet_risk_distribution": fleet.fleet_risk_distribution,
    "avg_fleet_score": fleet.avg_fleet_score,
    "risk_counts": fleet.risk_counts,
    "daily_alerts_range": fleet.daily_alerts_range,
    "density_heatmap": fleet.density_heatmap,
    "fleet_summary": fleet.fleet_summary,
    "device_profile": scores.device_profile,
    "device_score_summary": scores.device_score_summary,
    "device_daily_scores": scores.device_daily_scores,
    "device_daily_history": scores.device_daily_history,
    "device_daily_alerts": scores.device_daily_alerts,
    "driver_daily_scores_filled": scores.driver_daily_scores_filled,
    "device_alert_totals": scores.device_alert_totals,
    "device_score_stats": scores.device_score_stats,
    "device_activity_calendar": scores.device_activity_calendar,
    "device_days": scores.device_days,
    "driver_profile": scores.driver_profile,
    "device_latest_point": gps.device_latest_point,
    "device_gps_aggregate": gps.device_gps_aggregate,
    "device_gps_quality": gps.device_gps_quality,
    "device_positions": gps.device_positions,
    "alert_timeline": gps.alert_timeline,
    "device_map": gps.device_map,
    "device_route": gps.device_route,
    "device_bbox": gps.device_bbox,
    "fleet_hotspots": maps.fleet_hotspots,
    "hotspot_top20": maps.hotspot_top20,
    "hotspot_bounds": maps.hotspot_bounds,
    "hotspot_radius": maps.hotspot_radius,
    "driver_risk_map": maps.driver_risk_map,
    "points_analyzed_by_day": maps.points_analyzed_by_day,
    "points_received_by_day": maps.points_received_by_day,
    "nearby_density": density.nearby_density,
    "day_safety_class": display.day_safety_class,
    "score_grade": display.score_grade,
    "severity_breakdown": display.severity_breakdown,
    "driver_split_pct": display.driver_split_pct,
    "device_search": search.device_search,
    "route_endpoints": display.route_endpoints,
    "trip_day_summary": trips.trip_day_summary,
    "trip_flows": trips.trip_flows,
    "data_quality_report": checks.data_quality_report,
    "alert_code": checks.alert_spellings,
    "alert_rate_map": maps.alert_rate_map,
    "behaviour_profile_build": behaviour.behaviour_profile_build,
    "score_alert_audit": audit.score_alert_audit,
    "device_summary": views.device_summary,
}


def test_device_map_of_one_day(spark, odd_dir):
    sql = """
        SELECT device_id, event_id, gps_time, latitude, longitude, COALESCE(device_speed, 0.0) AS speed
        FROM gps_points
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND CAST(timezone('UTC', gps_time) AS DATE) = DATE '2025-02-23'
        QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time, event_id) <= 500"""
    assert_same_rows(gps.device_map(spark, odd_dir, day="2025-02-23"), odd_dir, sql)


def test_route_of_one_day_oldest_first(spark, odd_dir):
    route = gps.device_route(spark, odd_dir, day="2025-02-23")
    first = {r["device_id"]: r["gps_time"] for r in route.where("seq = 1").collect()}
    oldest = {r["device_id"]: r["gps_time"] for r in gps.device_map(spark, odd_dir, day="2025-02-23")
              .groupBy("device_id").agg({"gps_time": "min"}).withColumnRenamed("min(gps_time)", "gps_time").collect()}
    assert first == oldest and len(first) > 0


def test_daily_alerts_of_a_chosen_range(spark, odd_dir):
    sql = """
        SELECT score_date, CAST(SUM(total_hb) AS BIGINT) AS harsh_braking, CAST(SUM(total_ha) AS BIGINT) AS harsh_acceleration,
               CAST(SUM(total_rt) AS BIGINT) AS rash_turning
        FROM driver_daily_scores WHERE score_date BETWEEN DATE '2025-01-10' AND DATE '2025-01-20' GROUP BY score_date"""
    assert_same_rows(fleet.daily_alerts_range(spark, odd_dir, from_date="2025-01-10", to_date="2025-01-20"),
                     odd_dir, sql)


def test_other_clock_and_limit(spark, odd_dir):
    """as_of 2025-02-20 12:00 (30 days back: 2025-01-21 12:00) and 3 trips per device."""
    from fleetlens.operators.trips import trip_candidates

    sql = query_sql("trip_candidates").replace("2025-02-01 00:00:00+00", "2025-01-21 12:00:00+00").replace(
        "<= 100", "<= 3")
    assert_same_rows(trip_candidates(spark, odd_dir, as_of="2025-02-20T12:00:00", limit=3), odd_dir, sql)
