-- Per device, its 30 newest score rows (date desc, then updated_at desc with null first).
SELECT device_id, score_date, current_score, total_hb, total_ha, total_rt, hb_critical, hb_high, hb_medium, hb_low,
       ha_high, ha_medium, ha_low, rt_high, rt_medium, rt_low, total_deductions
FROM driver_daily_scores
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) <= 30
