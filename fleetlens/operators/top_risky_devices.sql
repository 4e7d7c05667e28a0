-- Ten devices whose latest score row is worst.
WITH latest AS (
    SELECT * FROM driver_daily_scores
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) = 1
)
SELECT device_id, score_date, current_score, total_hb, total_ha, total_rt, total_deductions
FROM latest ORDER BY current_score ASC NULLS LAST, total_deductions DESC, device_id LIMIT 10
