-- Active devices and points per UTC day since 2025-02-17, 14 newest days present.
SELECT CAST(timezone('UTC', gps_time) AS DATE) AS analytics_date,
       CAST(COUNT(DISTINCT device_id) AS BIGINT) AS active_devices, CAST(COUNT(*) AS BIGINT) AS total_points
FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-02-17 00:00:00+00'
GROUP BY 1 ORDER BY 1 DESC LIMIT 14
