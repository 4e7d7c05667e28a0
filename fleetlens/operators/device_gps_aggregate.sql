-- Per device, points since 2025-02-01 00:00 UTC.
SELECT device_id, MAX(gps_time) AS latest_time, CAST(timezone('UTC', MAX(gps_time)) AS DATE) AS latest_date,
       CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed, MAX(device_speed) AS max_speed,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE device_speed > 180) AS BIGINT) AS bad_speed_rows
FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' GROUP BY device_id
