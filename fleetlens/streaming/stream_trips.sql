-- Closed trips after reading all points in one micro-batch: clean-speed readings split where the
-- gap exceeds 30 minutes; a trip is closed when its last reading + 30 minutes is not after the
-- watermark (latest clean reading - 3 days).
WITH clean AS (
    SELECT device_id, event_id, gps_time, device_speed FROM gps_points
    WHERE device_speed IS NOT NULL AND device_speed BETWEEN 0 AND 180
), wm AS (SELECT MAX(gps_time) - INTERVAL 3 DAY AS w FROM clean),
flagged AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR gps_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY gps_time, event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_id
    FROM (SELECT *, lag(gps_time) OVER (PARTITION BY device_id ORDER BY gps_time, event_id) AS prev FROM clean)
), trips AS (
    SELECT device_id, MIN(gps_time) AS start_time, MAX(gps_time) AS end_time, CAST(COUNT(*) AS BIGINT) AS points,
           CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_speed,
           MAX(device_speed) AS max_speed
    FROM flagged GROUP BY device_id, trip_id
)
SELECT device_id, start_time, end_time, points, avg_speed, max_speed
FROM trips, wm WHERE end_time + INTERVAL 30 MINUTE <= w
