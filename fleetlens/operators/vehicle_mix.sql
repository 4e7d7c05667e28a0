-- Top 10 vehicle types by valid points of the 7 days before 2025-03-03.
SELECT CASE WHEN vehicle_type IS NULL OR vehicle_type = '' THEN 'unknown' ELSE vehicle_type END AS vehicle_type,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed
FROM gps_points
WHERE gps_time >= TIMESTAMPTZ '2025-02-24 00:00:00+00'
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1 ORDER BY rows DESC, vehicle_type LIMIT 10
