-- Per device seen in any input: latest point (any time), all-time alert sums with zeros,
-- safe flag when the sum is zero, and profile scores.
WITH s AS (
    SELECT device_id, SUM(total_hb) AS hb, SUM(total_ha) AS ha, SUM(total_rt) AS rt
    FROM driver_daily_scores GROUP BY device_id
), l AS (
    SELECT device_id, gps_time AS last_seen,
           CAST(ROUND(CAST(device_speed AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed, device_speed AS max_speed
    FROM gps_points
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) = 1
), ids AS (
    SELECT device_id FROM s UNION SELECT device_id FROM l UNION SELECT device_id FROM device_behaviour_profile
)
SELECT ids.device_id, l.last_seen,
       CAST(COALESCE(hb, 0) + COALESCE(ha, 0) + COALESCE(rt, 0) AS BIGINT) AS total_alerts,
       CAST(COALESCE(hb, 0) AS BIGINT) AS harsh_braking, CAST(COALESCE(ha, 0) AS BIGINT) AS harsh_acceleration,
       CAST(COALESCE(rt, 0) AS BIGINT) AS harsh_cornering,
       COALESCE(l.avg_speed, 0.0) AS avg_speed, COALESCE(l.max_speed, 0.0) AS max_speed,
       COALESCE(hb, 0) + COALESCE(ha, 0) + COALESCE(rt, 0) = 0 AS is_safe_driver,
       p.score_today, p.risk_category, p.score_7day_avg, p.score_30day_avg
FROM ids LEFT JOIN s ON s.device_id = ids.device_id LEFT JOIN l ON l.device_id = ids.device_id
LEFT JOIN device_behaviour_profile p ON p.device_id = ids.device_id
