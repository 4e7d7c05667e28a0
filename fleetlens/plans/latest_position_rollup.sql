-- Each device's latest valid position (greatest gps_time, then event_id).
SELECT device_id, latitude, longitude, device_speed, gps_time FROM gps_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) = 1
