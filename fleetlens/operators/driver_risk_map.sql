-- Latest valid position per device between 2025-02-24 and 2025-03-03 00:00 UTC with its risk.
WITH latest AS (
    SELECT DISTINCT ON (device_id) device_id, latitude, longitude, device_speed, gps_time
    FROM gps_points
    WHERE gps_time BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY device_id, gps_time DESC, event_id DESC
)
SELECT l.*, p.risk_category, COALESCE(p.score_30day_avg, 100.0) AS driver_score
FROM latest l LEFT JOIN device_behaviour_profile p ON p.device_id = l.device_id
