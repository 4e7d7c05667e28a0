-- Per device: span and statistics of all its score rows.
SELECT device_id, MIN(score_date) AS first_date, MAX(score_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS days,
       CAST(ROUND(CAST(AVG(current_score) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score,
       MIN(current_score) AS min_score, MAX(current_score) AS max_score,
       CAST(SUM(total_hb) AS BIGINT) AS total_hb, CAST(SUM(total_ha) AS BIGINT) AS total_ha,
       CAST(SUM(total_rt) AS BIGINT) AS total_rt, CAST(SUM(total_deductions) AS BIGINT) AS total_deductions
FROM driver_daily_scores GROUP BY device_id
