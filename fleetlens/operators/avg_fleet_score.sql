-- Mean of the devices' 30-day average scores.
SELECT AVG(score_30day_avg) AS avg_score FROM device_behaviour_profile
