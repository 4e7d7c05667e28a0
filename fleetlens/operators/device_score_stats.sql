-- Per device, score statistics over the 30 calendar days ending 2025-03-03.
WITH r AS (SELECT * FROM driver_daily_scores WHERE score_date >= DATE '2025-02-02'),
e AS (SELECT device_id, MIN(score_date) AS d0, MAX(score_date) AS d1 FROM r GROUP BY device_id)
SELECT r.device_id, MAX(current_score) AS best_score, MIN(current_score) AS worst_score,
       CAST(ROUND(CAST(AVG(current_score) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score,
       MIN(current_score) FILTER (WHERE score_date = d0) AS oldest_score,
       MIN(current_score) FILTER (WHERE score_date = d1) AS latest_score,
       CAST(COUNT(*) AS BIGINT) AS days, CAST(COUNT(*) FILTER (WHERE current_score = 0) AS BIGINT) AS zero_days
FROM r JOIN e ON e.device_id = r.device_id GROUP BY r.device_id
