-- All points per UTC day from 2025-02-01 to 2025-03-02.
SELECT CAST(timezone('UTC', gps_time) AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS points_received
FROM gps_points
WHERE CAST(timezone('UTC', gps_time) AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-03-02'
GROUP BY 1
