-- The latest score row's ten severities per device with share of the largest.
WITH l AS (
    SELECT * FROM driver_daily_scores
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY score_date DESC, updated_at DESC NULLS FIRST) = 1
), r AS (
    SELECT device_id, 'HB' AS alert_type, 'critical' AS tier, COALESCE(hb_critical, 0) AS count FROM l
    UNION ALL SELECT device_id, 'HB', 'high', COALESCE(hb_high, 0) FROM l
    UNION ALL SELECT device_id, 'HB', 'medium', COALESCE(hb_medium, 0) FROM l
    UNION ALL SELECT device_id, 'HB', 'low', COALESCE(hb_low, 0) FROM l
    UNION ALL SELECT device_id, 'HA', 'high', COALESCE(ha_high, 0) FROM l
    UNION ALL SELECT device_id, 'HA', 'medium', COALESCE(ha_medium, 0) FROM l
    UNION ALL SELECT device_id, 'HA', 'low', COALESCE(ha_low, 0) FROM l
    UNION ALL SELECT device_id, 'RT', 'high', COALESCE(rt_high, 0) FROM l
    UNION ALL SELECT device_id, 'RT', 'medium', COALESCE(rt_medium, 0) FROM l
    UNION ALL SELECT device_id, 'RT', 'low', COALESCE(rt_low, 0) FROM l
)
SELECT device_id, alert_type, tier, CAST(count AS INTEGER) AS count,
       CAST(ROUND(CAST(count / GREATEST(1, MAX(count) OVER (PARTITION BY device_id)) * 100 AS DECIMAL(24,10)), 1) AS DOUBLE) AS pct
FROM r
