-- Per device, sums over the 30 calendar days ending 2025-03-03 (score_date >= 2025-02-02).
SELECT device_id,
       CAST(SUM(hb_critical) AS BIGINT) AS hb_critical, CAST(SUM(hb_high) AS BIGINT) AS hb_high,
       CAST(SUM(hb_medium) AS BIGINT) AS hb_medium, CAST(SUM(hb_low) AS BIGINT) AS hb_low,
       CAST(SUM(ha_high) AS BIGINT) AS ha_high, CAST(SUM(ha_medium) AS BIGINT) AS ha_medium,
       CAST(SUM(ha_low) AS BIGINT) AS ha_low, CAST(SUM(rt_high) AS BIGINT) AS rt_high,
       CAST(SUM(rt_medium) AS BIGINT) AS rt_medium, CAST(SUM(rt_low) AS BIGINT) AS rt_low,
       CAST(SUM(total_hb) AS BIGINT) AS total_hb, CAST(SUM(total_ha) AS BIGINT) AS total_ha,
       CAST(SUM(total_rt) AS BIGINT) AS total_rt, CAST(SUM(total_deductions) AS BIGINT) AS total_deductions,
       CAST(COUNT(*) AS BIGINT) AS active_days
FROM driver_daily_scores WHERE score_date >= DATE '2025-02-02' GROUP BY device_id
