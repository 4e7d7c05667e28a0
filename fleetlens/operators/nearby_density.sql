-- Per device, busiest fleet cells inside its widened 30-day box (raw points filtered by the box).
WITH pts AS (
    SELECT device_id, latitude, longitude, CAST(timezone('UTC', gps_time) AS DATE) AS day
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), box AS (
    SELECT device_id, MIN(latitude) - 0.08 AS min_lat, MAX(latitude) + 0.08 AS max_lat,
           MIN(longitude) - 0.08 AS min_lon, MAX(longitude) + 0.08 AS max_lon
    FROM pts GROUP BY device_id
), c AS (
    SELECT b.device_id, CAST(ROUND(CAST(p.latitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS latitude,
           CAST(ROUND(CAST(p.longitude AS DECIMAL(24,10)), 4) AS DOUBLE) AS longitude,
           CAST(COUNT(DISTINCT p.device_id) AS BIGINT) AS devices, CAST(COUNT(*) AS BIGINT) AS points,
           CAST(COUNT(DISTINCT p.day) AS BIGINT) AS active_days, MAX(p.day) AS latest_date
    FROM box b JOIN pts p ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_lon AND b.max_lon
    GROUP BY 1, 2, 3
    HAVING COUNT(*) > 5
)
SELECT * FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY devices DESC, points DESC, latitude, longitude) <= 200
