-- Devices per stored risk category, null included.
SELECT risk_category, CAST(COUNT(*) AS BIGINT) AS devices FROM device_behaviour_profile GROUP BY risk_category
