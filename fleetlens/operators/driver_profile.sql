-- Profiles with averages to 1 and rates to 2 decimals.
SELECT device_id, risk_category, score_today,
       CAST(ROUND(CAST(score_7day_avg AS DECIMAL(24,10)), 1) AS DOUBLE) AS score_7day_avg,
       CAST(ROUND(CAST(score_30day_avg AS DECIMAL(24,10)), 1) AS DOUBLE) AS score_30day_avg,
       total_alerts_7d, total_alerts_30d,
       CAST(ROUND(CAST(braking_rate_per_100km AS DECIMAL(24,10)), 2) AS DOUBLE) AS braking_rate_per_100km,
       CAST(ROUND(CAST(accel_rate_per_100km AS DECIMAL(24,10)), 2) AS DOUBLE) AS accel_rate_per_100km,
       CAST(ROUND(CAST(cornering_rate_per_100km AS DECIMAL(24,10)), 2) AS DOUBLE) AS cornering_rate_per_100km,
       last_updated
FROM device_behaviour_profile
