SELECT CAST(ROUND(CAST(latitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS latitude,
       CAST(ROUND(CAST(longitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS longitude,
       COUNT(*) AS points,
       COUNT(*) FILTER (WHERE alert = 'HB') AS harsh_braking,
       COUNT(*) FILTER (WHERE alert = 'HA') AS harsh_acceleration,
       COUNT(*) FILTER (WHERE alert = 'RT') AS harsh_cornering,
       COUNT(*) FILTER (WHERE alert IN ('HB', 'HA', 'RT')) / COUNT(*) * 1000 AS alert_rate_per_1k
FROM gps_points
WHERE CAST(timezone('UTC', gps_time) AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-03-02'
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
