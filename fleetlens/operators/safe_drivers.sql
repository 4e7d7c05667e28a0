-- Alert-free or high-scoring devices since 2025-02-01 with their 30-day point counts (25).
WITH s AS (
    SELECT device_id, AVG(current_score) AS avg_raw, CAST(COUNT(DISTINCT score_date) AS BIGINT) AS active_days,
           CAST(SUM(total_hb + total_ha + total_rt) AS INTEGER) AS total_alerts
    FROM driver_daily_scores WHERE score_date >= DATE '2025-02-01' GROUP BY device_id
    HAVING SUM(total_hb + total_ha + total_rt) = 0 OR AVG(current_score) >= 85
), g AS (
    SELECT device_id, COUNT(*) AS n FROM gps_points
    WHERE gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' GROUP BY device_id
)
SELECT s.device_id, CAST(ROUND(CAST(avg_raw AS DECIMAL(24,10)), 1) AS DOUBLE) AS avg_score, active_days, total_alerts,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS gps_points,
       CAST(round_even(COALESCE(g.n, 0) / GREATEST(active_days, 1), 0) AS BIGINT) AS avg_daily_pts
FROM s LEFT JOIN g ON g.device_id = s.device_id
ORDER BY avg_score DESC NULLS FIRST, active_days DESC, s.device_id LIMIT 25
