-- 15 devices with most readings over 180 km/h in the 30 days before 2025-03-03.
SELECT device_id, CAST(COUNT(*) AS BIGINT) AS bad_speed_rows, MAX(device_speed) AS max_speed,
       MAX(gps_time) AS latest_bad_gps_time
FROM gps_points WHERE device_speed > 180 AND gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
GROUP BY device_id ORDER BY bad_speed_rows DESC, max_speed DESC, device_id LIMIT 15
