-- Devices per known risk category with its severity rank.
SELECT risk_category, CAST(COUNT(*) AS BIGINT) AS devices,
       CAST(CASE risk_category WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
                               WHEN 'Low' THEN 4 ELSE 5 END AS INTEGER) AS rank_order
FROM device_behaviour_profile WHERE risk_category IS NOT NULL GROUP BY risk_category
