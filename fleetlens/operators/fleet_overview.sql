-- One-row fleet headline at 2025-03-03 00:00 UTC.
SELECT
    (SELECT CAST(COUNT(*) AS BIGINT) FROM driver_daily_scores) AS score_rows,
    (SELECT CAST(COUNT(DISTINCT device_id) AS BIGINT) FROM driver_daily_scores) AS scored_devices,
    (SELECT CAST(ROUND(CAST(AVG(current_score) AS DECIMAL(24,10)), 2) AS DOUBLE) FROM driver_daily_scores) AS avg_score,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM device_behaviour_profile WHERE risk_category = 'Critical') AS critical_devices,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00') AS position_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
        AND device_speed > 180) AS high_speed_rows
