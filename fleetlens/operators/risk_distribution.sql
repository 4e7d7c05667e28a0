-- Devices and mean scores per stored risk category (null is a group).
SELECT risk_category, CAST(COUNT(*) AS BIGINT) AS devices,
       CAST(ROUND(CAST(AVG(score_today) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score_today,
       CAST(ROUND(CAST(AVG(score_7day_avg) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score_7d,
       CAST(ROUND(CAST(AVG(score_30day_avg) AS DECIMAL(24,10)), 2) AS DOUBLE) AS avg_score_30d
FROM device_behaviour_profile GROUP BY risk_category
