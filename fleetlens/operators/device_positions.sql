-- Per device, its 100 newest valid positions since 2025-02-01 00:00 UTC.
SELECT device_id, event_id, gps_time, latitude, longitude, device_speed, orientation, alert
FROM gps_points
WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) <= 100
