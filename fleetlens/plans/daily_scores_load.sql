-- Current scores: per device and day the version with the greatest updated_at (null lowest).
SELECT * FROM driver_daily_scores
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id, score_date ORDER BY updated_at DESC NULLS LAST) = 1
