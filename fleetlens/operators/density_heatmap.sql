-- 20,000 busiest 0.0001-degree cells of valid points on UTC days 2025-02-01 to 2025-03-02.
SELECT CAST(ROUND(CAST(latitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS latitude_4dp,
       CAST(ROUND(CAST(longitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS longitude_4dp,
       CAST(COUNT(*) AS BIGINT) AS points
FROM gps_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND CAST(timezone('UTC', gps_time) AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-03-02'
GROUP BY 1, 2 ORDER BY points DESC, latitude_4dp, longitude_4dp LIMIT 20000
