-- Per device and UTC day of trip start: trips, driving seconds, points and longest trip,
-- over clean-speed readings since 2025-02-01 00:00 UTC split at gaps over 30 minutes.
WITH pts AS (
    SELECT device_id, event_id, gps_time,
           lag(gps_time) OVER (PARTITION BY device_id ORDER BY gps_time, event_id) AS prev_time
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND device_speed BETWEEN 0 AND 180
), numbered AS (
    SELECT *, SUM(CASE WHEN prev_time IS NULL OR gps_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY gps_time, event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_id
    FROM pts
), trips AS (
    SELECT device_id, trip_id, MIN(gps_time) AS start_time, MAX(gps_time) AS end_time, COUNT(*) AS points
    FROM numbered GROUP BY device_id, trip_id
)
SELECT device_id, CAST(timezone('UTC', start_time) AS DATE) AS trip_date, CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(epoch(end_time - start_time)) AS driving_seconds, CAST(SUM(points) AS BIGINT) AS points,
       MAX(epoch(end_time - start_time)) AS longest_trip_seconds
FROM trips GROUP BY 1, 2
