-- Totals of the three alert types over all daily score rows.
SELECT 'Harsh Braking' AS event_type, CAST(SUM(total_hb) AS BIGINT) AS event_count FROM driver_daily_scores
UNION ALL SELECT 'Harsh Acceleration', CAST(SUM(total_ha) AS BIGINT) FROM driver_daily_scores
UNION ALL SELECT 'Rash Turning', CAST(SUM(total_rt) AS BIGINT) FROM driver_daily_scores
