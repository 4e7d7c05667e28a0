-- Per device, its 30 newest score rows with null severities as 0.
SELECT device_id, score_date, current_score, total_hb, total_ha, total_rt,
       COALESCE(hb_critical, 0) AS hb_critical, COALESCE(hb_high, 0) AS hb_high, COALESCE(hb_medium, 0) AS hb_medium,
       COALESCE(hb_low, 0) AS hb_low, COALESCE(ha_high, 0) AS ha_high, COALESCE(ha_medium, 0) AS ha_medium,
       COALESCE(ha_low, 0) AS ha_low, COALESCE(rt_high, 0) AS rt_high, COALESCE(rt_medium, 0) AS rt_medium,
       COALESCE(rt_low, 0) AS rt_low, total_deductions
FROM driver_daily_scores
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) <= 30
