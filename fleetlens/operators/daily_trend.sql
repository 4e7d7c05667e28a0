-- Per score date, the 14 newest dates present.
SELECT score_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(ROUND(CAST(AVG(current_score) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score,
       CAST(SUM(total_hb) AS BIGINT) AS harsh_braking, CAST(SUM(total_ha) AS BIGINT) AS harsh_acceleration,
       CAST(SUM(total_rt) AS BIGINT) AS rash_turning, CAST(SUM(total_deductions) AS BIGINT) AS total_deductions
FROM driver_daily_scores GROUP BY score_date ORDER BY score_date DESC LIMIT 14
