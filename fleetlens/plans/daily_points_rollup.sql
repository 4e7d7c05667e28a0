-- All points per UTC day of gps_time.
SELECT CAST(timezone('UTC', gps_time) AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS points_received
FROM gps_points GROUP BY 1
