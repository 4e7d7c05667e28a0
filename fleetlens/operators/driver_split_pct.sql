-- Safe and risky shares of profiled devices.
WITH c AS (
    SELECT COUNT(*) FILTER (WHERE lower(risk_category) IN ('high', 'critical')) AS risky,
           COUNT(*) FILTER (WHERE risk_category IS NULL OR lower(risk_category) NOT IN ('high', 'critical')) AS safe
    FROM device_behaviour_profile
)
SELECT 'safe' AS "group", CAST(safe AS BIGINT) AS devices,
       CASE WHEN safe + risky = 0 THEN 0.0 ELSE round_even(safe / (safe + risky) * 100, 1) END AS pct FROM c
UNION ALL
SELECT 'risky', CAST(risky AS BIGINT), CASE WHEN safe + risky = 0 THEN 0.0 ELSE round_even(risky / (safe + risky) * 100, 1) END FROM c
