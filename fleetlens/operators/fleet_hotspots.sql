-- Per alert code, the 200 busiest 0.01-degree cells of the 3 days before 2025-03-03.
WITH cells AS (
    SELECT alert, CAST(ROUND(CAST(latitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS latitude,
           CAST(ROUND(CAST(longitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS longitude,
           CAST(COUNT(*) AS INTEGER) AS events,
           CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 1) AS DOUBLE) AS avg_speed
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-28 00:00:00+00' AND alert IN ('HB', 'HA', 'RT')
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY 1, 2, 3
)
SELECT * FROM cells
QUALIFY ROW_NUMBER() OVER (PARTITION BY alert ORDER BY events DESC, latitude, longitude) <= 200
