-- Alerts of the 7 days before 2025-03-03 per UTC hour, 24 rows.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (
    SELECT CAST(hour(timezone('UTC', gps_time)) AS INTEGER) AS hour,
           COUNT(*) FILTER (WHERE alert = 'HB') AS hb, COUNT(*) FILTER (WHERE alert = 'HA') AS ha,
           COUNT(*) FILTER (WHERE alert = 'RT') AS rt
    FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-02-24 00:00:00+00' GROUP BY 1
)
SELECT h.hour, CAST(COALESCE(hb, 0) AS BIGINT) AS harsh_braking, CAST(COALESCE(ha, 0) AS BIGINT) AS harsh_acceleration,
       CAST(COALESCE(rt, 0) AS BIGINT) AS harsh_cornering
FROM h LEFT JOIN c ON c.hour = h.hour
