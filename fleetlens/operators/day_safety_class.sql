-- Class of each of a device's 30 newest score rows by its alert count.
WITH d AS (
    SELECT device_id, score_date, COALESCE(total_hb, 0) + COALESCE(total_ha, 0) + COALESCE(total_rt, 0) AS alerts
    FROM driver_daily_scores
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) <= 30
)
SELECT device_id, score_date, alerts,
       CASE WHEN alerts = 0 THEN 'safe' WHEN alerts <= 3 THEN 'mild' ELSE 'bad' END AS day_class
FROM d
