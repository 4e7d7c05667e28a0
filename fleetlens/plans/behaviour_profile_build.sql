WITH versions AS (
    SELECT * FROM driver_daily_scores
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id, score_date ORDER BY updated_at DESC NULLS LAST) = 1
), month AS (
    SELECT * FROM versions WHERE score_date >= DATE '2025-02-02'
), track AS (
    SELECT device_id, radians(latitude) AS lat, radians(longitude) AS lon, epoch_us(gps_time) AS micros, event_id
    FROM (SELECT DISTINCT * FROM gps_points)
    WHERE gps_time >= TIMESTAMPTZ '2025-02-02 00:00:00+00' AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND device_speed BETWEEN 0 AND 180
), legs AS (
    SELECT device_id, (micros - LAG(micros) OVER w) / 3.6e9 AS hours,
           2 * 6371 * asin(sqrt(pow(sin((lat - LAG(lat) OVER w) / 2), 2)
               + cos(lat) * cos(LAG(lat) OVER w) * pow(sin((lon - LAG(lon) OVER w) / 2), 2))) AS km
    FROM track WINDOW w AS (PARTITION BY device_id ORDER BY micros, event_id)
), driven AS (
    SELECT device_id, SUM(km) AS km FROM legs WHERE hours > 0 AND hours <= 0.5 AND km / hours <= 180 GROUP BY device_id
), figures AS (
    SELECT v.device_id, FIRST(v.current_score ORDER BY v.score_date DESC) AS score_today,
           AVG(v.current_score) FILTER (WHERE v.score_date >= DATE '2025-02-25') AS score_7day_avg,
           COALESCE(SUM(total_hb + total_ha + total_rt) FILTER (WHERE v.score_date >= DATE '2025-02-25'), 0) AS alerts_7d
    FROM versions v GROUP BY v.device_id
), sums AS (
    SELECT device_id, AVG(current_score) AS score, SUM(total_hb) AS hb, SUM(total_ha) AS ha, SUM(total_rt) AS rt
    FROM month GROUP BY device_id
)
SELECT f.device_id, score_today, score_7day_avg, s.score AS score_30day_avg, alerts_7d AS total_alerts_7d,
       COALESCE(hb + ha + rt, 0) AS total_alerts_30d, COALESCE(km, 0) AS km_30d,
       COALESCE(hb, 0) / NULLIF(km, 0) * 100 AS braking_rate_per_100km,
       COALESCE(ha, 0) / NULLIF(km, 0) * 100 AS accel_rate_per_100km,
       COALESCE(rt, 0) / NULLIF(km, 0) * 100 AS cornering_rate_per_100km
FROM figures f LEFT JOIN sums s USING (device_id) LEFT JOIN driven d USING (device_id)
