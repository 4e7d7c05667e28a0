-- Analytic points: one row per event_id (replays are exact copies), UTC day and validity flags.
SELECT DISTINCT ON (event_id) event_id, device_id, gps_time, latitude, longitude, device_speed, orientation,
       vehicle_type, alert, received_at, CAST(timezone('UTC', gps_time) AS DATE) AS gps_date,
       COALESCE(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, FALSE) AS valid_coord,
       COALESCE(device_speed BETWEEN 0 AND 180, FALSE) AS clean_speed
FROM gps_points
