WITH readings AS (
    SELECT DISTINCT device_id, event_id, gps_time, latitude, longitude FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND device_speed BETWEEN 0 AND 180
), marked AS (
    SELECT *, CASE WHEN epoch_us(gps_time) - epoch_us(LAG(gps_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS begins
    FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY gps_time, event_id)
), numbered AS (
    SELECT *, SUM(begins) OVER (PARTITION BY device_id ORDER BY gps_time, event_id) AS trip,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS placed,
           CAST(ROUND(CAST(latitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS lat,
           CAST(ROUND(CAST(longitude AS DECIMAL(24,10)), 2) AS DOUBLE) AS lon
    FROM marked
), trips AS (
    SELECT device_id, (epoch_us(MAX(gps_time)) - epoch_us(MIN(gps_time))) / 6e7 AS minutes,
           FIRST(lat ORDER BY gps_time, event_id) FILTER (WHERE placed) AS start_lat,
           FIRST(lon ORDER BY gps_time, event_id) FILTER (WHERE placed) AS start_lon,
           FIRST(lat ORDER BY gps_time DESC, event_id DESC) FILTER (WHERE placed) AS end_lat,
           FIRST(lon ORDER BY gps_time DESC, event_id DESC) FILTER (WHERE placed) AS end_lon
    FROM numbered GROUP BY device_id, trip
)
SELECT start_lat, start_lon, end_lat, end_lon, COUNT(*) AS trips, COUNT(DISTINCT device_id) AS devices,
       AVG(minutes) AS avg_minutes
FROM trips WHERE start_lat IS NOT NULL GROUP BY ALL
