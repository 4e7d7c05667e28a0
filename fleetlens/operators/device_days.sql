-- Score rows since 2025-02-01 with the day's alert count (kept under the name gps_points).
SELECT device_id, score_date, total_hb + total_ha + total_rt AS gps_points
FROM driver_daily_scores WHERE score_date >= DATE '2025-02-01'
