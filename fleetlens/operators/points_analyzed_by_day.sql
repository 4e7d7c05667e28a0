-- Valid points per UTC day from 2025-02-01 to 2025-03-02.
SELECT CAST(timezone('UTC', gps_time) AS DATE) AS analytics_date, CAST(COUNT(*) AS BIGINT) AS points
FROM gps_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND CAST(timezone('UTC', gps_time) AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-03-02'
GROUP BY 1
