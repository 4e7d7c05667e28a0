WITH good AS (
    SELECT MIN(event_id) AS event_id, device_id, gps_time, latitude, longitude, device_speed, alert
    FROM gps_points
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
      AND device_speed BETWEEN 0 AND 180 AND gps_time <= received_at AND received_at <= gps_time + INTERVAL 3 DAY
    GROUP BY device_id, gps_time, latitude, longitude, device_speed, alert, orientation, vehicle_type
), steps AS (
    SELECT *, (epoch_us(gps_time) - epoch_us(LAG(gps_time) OVER w)) / 1e6 AS apart,
           2 * 6371 * asin(sqrt(pow(sin(radians(latitude - LAG(latitude) OVER w) / 2), 2)
               + cos(radians(latitude)) * cos(radians(LAG(latitude) OVER w))
               * pow(sin(radians(longitude - LAG(longitude) OVER w) / 2), 2))) AS far
    FROM good WINDOW w AS (PARTITION BY device_id ORDER BY gps_time, event_id)
), numbered AS (
    SELECT *, apart IS NULL OR apart > 1800 AS begins,
           COUNT(*) FILTER (WHERE apart IS NULL OR apart > 1800) OVER (PARTITION BY device_id ORDER BY gps_time, event_id) AS trip_id
    FROM steps
), jumps AS (
    SELECT device_id, CASE WHEN NOT begins AND far * 3600 > 180 * apart THEN far END AS far FROM numbered
)
SELECT device_id, COUNT(*) AS readings, COUNT(far) AS jumps, COUNT(far) / COUNT(*) AS jump_share,
       COALESCE(SUM(far), 0) AS jump_km, MAX(far) AS longest_jump_km
FROM jumps GROUP BY device_id
