-- Per device, its 500 newest points with coordinates of the 24 hours before 2025-03-03.
SELECT device_id, event_id, gps_time, latitude, longitude, COALESCE(device_speed, 0.0) AS speed
FROM gps_points
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) <= 500
