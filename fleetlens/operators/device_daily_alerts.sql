-- Per device, alert series of its 30 newest score rows, null as 0.
SELECT device_id, score_date, COALESCE(total_hb, 0) AS harsh_braking, COALESCE(total_ha, 0) AS harsh_acceleration,
       COALESCE(total_rt, 0) AS cornering
FROM driver_daily_scores
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) <= 30
