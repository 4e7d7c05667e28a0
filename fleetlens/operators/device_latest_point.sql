-- Each device's latest point (greatest gps_time, then event_id), no time bound.
SELECT device_id, gps_time AS latest_time,
       CAST(ROUND(CAST(device_speed AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed, device_speed AS max_speed,
       1 AS rows, device_speed > 180 AS is_bad_speed
FROM gps_points
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) = 1
