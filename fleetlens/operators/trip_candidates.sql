-- Trips per device: clean-speed readings of the 30 days before 2025-03-03 00:00 UTC,
-- split where the gap to the previous reading exceeds 30 minutes; newest 100 per device.
WITH pts AS (
    SELECT device_id, event_id, gps_time, device_speed, latitude, longitude,
           lag(gps_time) OVER (PARTITION BY device_id ORDER BY gps_time, event_id) AS prev_time
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
      AND device_speed IS NOT NULL AND device_speed BETWEEN 0 AND 180
), flagged AS (
    SELECT *,
           SUM(CASE WHEN prev_time IS NULL OR gps_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY device_id ORDER BY gps_time, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_id
    FROM pts
), trips AS (
    SELECT device_id, CAST(trip_id AS BIGINT) AS trip_id,
           MIN(gps_time) AS start_time, MAX(gps_time) AS end_time,
           CAST(COUNT(*) AS BIGINT) AS points,
           CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed,
           MAX(device_speed) AS max_speed,
           MIN(latitude) AS min_lat, MAX(latitude) AS max_lat,
           MIN(longitude) AS min_lon, MAX(longitude) AS max_lon
    FROM flagged
    GROUP BY device_id, trip_id
)
SELECT * FROM trips
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY start_time DESC, trip_id DESC) <= 100
