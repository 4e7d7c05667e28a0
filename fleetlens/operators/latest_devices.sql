-- Most recently scored devices (12) with their profile figures.
WITH latest AS (
    SELECT device_id, MAX(score_date) AS latest_score_date, MAX(updated_at) AS latest_score_update
    FROM driver_daily_scores GROUP BY device_id
)
SELECT l.device_id, l.latest_score_date, l.latest_score_update, p.risk_category, p.score_today,
       p.score_7day_avg, p.last_updated
FROM latest l LEFT JOIN device_behaviour_profile p ON p.device_id = l.device_id
ORDER BY l.latest_score_date DESC NULLS FIRST, l.latest_score_update DESC NULLS LAST, l.device_id
LIMIT 12
