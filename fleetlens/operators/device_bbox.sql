-- Per device, box of its valid points since 2025-02-01 widened by 0.08 degrees.
SELECT device_id, MIN(latitude) - 0.08 AS min_lat, MAX(latitude) + 0.08 AS max_lat,
       MIN(longitude) - 0.08 AS min_lon, MAX(longitude) + 0.08 AS max_lon
FROM gps_points
WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY device_id
