-- GPS quality of the 24 hours before 2025-03-03 00:00 UTC.
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE device_speed > 180) AS BIGINT) AS speed_gt_180_rows,
       CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed,
       MAX(device_speed) AS max_speed
FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
