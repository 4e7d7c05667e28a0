-- Devices whose id contains '0000' in scores, profiles or points since 2025-02-01; 20 ranked.
WITH c AS (
    SELECT device_id FROM driver_daily_scores WHERE device_id ILIKE '%0000%'
    UNION SELECT device_id FROM device_behaviour_profile WHERE device_id ILIKE '%0000%'
    UNION SELECT device_id FROM gps_points
          WHERE device_id ILIKE '%0000%' AND gps_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
), s AS (
    SELECT device_id, MAX(score_date) AS latest_score_date, MAX(created_at) AS latest_created_at
    FROM driver_daily_scores GROUP BY device_id
)
SELECT c.device_id, c.device_id = '0000' AS exact_match, s.latest_score_date, s.latest_created_at,
       p.risk_category, p.last_updated
FROM c LEFT JOIN s ON s.device_id = c.device_id LEFT JOIN device_behaviour_profile p ON p.device_id = c.device_id
ORDER BY exact_match DESC, latest_score_date DESC NULLS LAST, last_updated DESC NULLS LAST, c.device_id
LIMIT 20
