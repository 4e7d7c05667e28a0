-- Daily alert sums for score dates 2025-02-01 to 2025-03-02.
SELECT score_date, CAST(SUM(total_hb) AS BIGINT) AS harsh_braking, CAST(SUM(total_ha) AS BIGINT) AS harsh_acceleration,
       CAST(SUM(total_rt) AS BIGINT) AS rash_turning
FROM driver_daily_scores WHERE score_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-02' GROUP BY score_date
