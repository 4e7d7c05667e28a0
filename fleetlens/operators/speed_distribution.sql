-- 10 km/h buckets (half to even) of speed at alert, 7 days before 2025-03-03.
SELECT alert, CAST(round_even(device_speed / 10, 0) * 10 AS INTEGER) AS speed_bucket, CAST(COUNT(*) AS BIGINT) AS events
FROM gps_points
WHERE gps_time >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND alert IN ('HB', 'HA', 'RT')
  AND device_speed BETWEEN 0 AND 200
GROUP BY 1, 2
