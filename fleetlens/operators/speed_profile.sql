-- Per device, speed changes between its 300 newest clean readings since 2025-02-01 00:00 UTC.
WITH kept AS (
    SELECT device_id, event_id, gps_time, device_speed
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND device_speed BETWEEN 0 AND 180
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) <= 300
), d AS (
    SELECT *, device_speed - lag(device_speed) OVER w AS delta, epoch(gps_time - lag(gps_time) OVER w) AS elapsed
    FROM kept WINDOW w AS (PARTITION BY device_id ORDER BY gps_time, event_id)
)
SELECT device_id, event_id, gps_time, device_speed,
       CAST(ROUND(CAST(delta AS DECIMAL(24,10)), 2) AS DOUBLE) AS speed_delta,
       CAST(ROUND(CAST(elapsed AS DECIMAL(24,10)), 1) AS DOUBLE) AS elapsed_sec,
       CAST(ROUND(CAST(CASE WHEN elapsed > 0 THEN delta / elapsed END AS DECIMAL(24,10)), 3) AS DOUBLE) AS accel_ms2,
       CASE WHEN delta IS NULL THEN 'start' WHEN delta > 15 THEN 'hard_accel' WHEN delta > 5 THEN 'accel'
            WHEN delta < -15 THEN 'hard_brake' WHEN delta < -5 THEN 'brake' ELSE 'cruise' END AS label
FROM d
