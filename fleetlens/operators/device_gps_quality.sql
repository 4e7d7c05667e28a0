-- Per device, GPS quality of points since 2025-02-01 00:00 UTC.
SELECT device_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE device_speed > 180) AS BIGINT) AS bad_speed_rows,
       CAST(COUNT(*) FILTER (WHERE device_speed > 0 AND device_speed <= 180) AS BIGINT) AS moving_rows,
       CAST(ROUND(CAST(AVG(device_speed) FILTER (WHERE device_speed <= 180) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed,
       MAX(device_speed) FILTER (WHERE device_speed <= 180) AS max_speed,
       MIN(gps_time) AS first_time, MAX(gps_time) AS last_time
FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' GROUP BY device_id
