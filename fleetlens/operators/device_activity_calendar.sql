-- Score rows since 2025-02-02 (30 days ending 2025-03-03) with the day's alerts.
SELECT device_id, score_date, current_score, total_hb + total_ha + total_rt AS alerts
FROM driver_daily_scores WHERE score_date >= DATE '2025-02-02'
