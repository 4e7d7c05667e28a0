-- Route cleaning over the map points (newest first, last 24 hours) as a recursive walk:
-- a point is kept when it neither jumps (> 0.30 degrees) nor jitters (< 0.00015 in both)
-- against the last kept point; the first point is always kept.
WITH RECURSIVE m AS (
    SELECT device_id, gps_time, latitude, longitude, COALESCE(device_speed, 0.0) AS speed,
           ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY gps_time DESC, event_id DESC) AS rn
    FROM gps_points
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
), walk AS (
    SELECT device_id, rn, gps_time, latitude, longitude, speed, TRUE AS kept,
           latitude AS last_lat, longitude AS last_lon
    FROM m WHERE rn = 1
    UNION ALL
    SELECT m.device_id, m.rn, m.gps_time, m.latitude, m.longitude, m.speed,
           NOT (abs(m.latitude - w.last_lat) > 0.30 OR abs(m.longitude - w.last_lon) > 0.30
                OR (abs(m.latitude - w.last_lat) < 0.00015 AND abs(m.longitude - w.last_lon) < 0.00015)) AS kept,
           CASE WHEN NOT (abs(m.latitude - w.last_lat) > 0.30 OR abs(m.longitude - w.last_lon) > 0.30
                OR (abs(m.latitude - w.last_lat) < 0.00015 AND abs(m.longitude - w.last_lon) < 0.00015))
                THEN m.latitude ELSE w.last_lat END,
           CASE WHEN NOT (abs(m.latitude - w.last_lat) > 0.30 OR abs(m.longitude - w.last_lon) > 0.30
                OR (abs(m.latitude - w.last_lat) < 0.00015 AND abs(m.longitude - w.last_lon) < 0.00015))
                THEN m.longitude ELSE w.last_lon END
    FROM walk w JOIN m ON m.device_id = w.device_id AND m.rn = w.rn + 1 AND m.rn <= 500
)
SELECT device_id, CAST(ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY rn) AS INTEGER) AS seq,
       gps_time, latitude, longitude, speed
FROM walk WHERE kept
