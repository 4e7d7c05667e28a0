-- Per device, its 200 newest HB/HA/RT points since 2025-02-24 00:00 UTC with display text.
WITH a AS (
    SELECT device_id, event_id, gps_time, latitude, longitude, alert,
           CASE alert WHEN 'HB' THEN 'Harsh Braking' WHEN 'HA' THEN 'Harsh Acceleration' ELSE 'Rash Turning' END AS alert_name,
           COALESCE(device_speed, 0.0) AS speed
    FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND alert IN ('HB', 'HA', 'RT')
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) <= 200
)
SELECT *, alert_name || ' — ' || CAST(CAST(round_even(speed, 0) AS BIGINT) AS VARCHAR) || ' km/h' AS label FROM a
