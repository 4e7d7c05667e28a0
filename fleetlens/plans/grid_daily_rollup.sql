-- Valid points per UTC day and 0.0001-degree cell.
SELECT CAST(timezone('UTC', gps_time) AS DATE) AS analytics_date,
       CAST(ROUND(CAST(latitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS latitude_4dp,
       CAST(ROUND(CAST(longitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS longitude_4dp,
       CAST(COUNT(*) AS BIGINT) AS points_count
FROM gps_points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
