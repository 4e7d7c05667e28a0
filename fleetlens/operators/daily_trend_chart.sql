-- Alert sums of the 30 newest score dates present.
SELECT score_date, CAST(COALESCE(SUM(total_hb), 0) AS BIGINT) AS harsh_braking,
       CAST(COALESCE(SUM(total_ha), 0) AS BIGINT) AS harsh_acceleration,
       CAST(COALESCE(SUM(total_rt), 0) AS BIGINT) AS cornering
FROM driver_daily_scores GROUP BY score_date ORDER BY score_date DESC LIMIT 30
