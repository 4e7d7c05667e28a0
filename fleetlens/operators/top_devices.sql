-- 50 devices with most alerts since 2025-02-01 (31 score days before 2025-03-03).
WITH d AS (
    SELECT device_id, CAST(SUM(total_hb) AS INTEGER) AS harsh_braking, CAST(SUM(total_ha) AS INTEGER) AS harsh_acceleration,
           CAST(SUM(total_rt) AS INTEGER) AS harsh_cornering, MIN(current_score) AS current_score
    FROM driver_daily_scores WHERE score_date >= DATE '2025-02-01' GROUP BY device_id
)
SELECT device_id, harsh_braking, harsh_acceleration, harsh_cornering,
       harsh_braking + harsh_acceleration + harsh_cornering AS total_alerts, current_score
FROM d WHERE harsh_braking + harsh_acceleration + harsh_cornering > 0
ORDER BY total_alerts DESC, device_id LIMIT 50
