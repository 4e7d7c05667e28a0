-- Fleet KPI row at 2025-03-03 00:00 UTC.
WITH s AS (
    SELECT COALESCE(SUM(total_hb), 0) AS hb, COALESCE(SUM(total_ha), 0) AS ha, COALESCE(SUM(total_rt), 0) AS rt,
           COUNT(DISTINCT device_id) AS devices,
           COALESCE(CAST(ROUND(CAST(AVG(current_score) AS DECIMAL(24,10)), 2) AS DOUBLE), 0) AS avg_score
    FROM driver_daily_scores
), p AS (
    SELECT COUNT(*) FILTER (WHERE lower(risk_category) IN ('high', 'critical')) AS risky,
           COUNT(*) FILTER (WHERE lower(risk_category) NOT IN ('high', 'critical') OR risk_category IS NULL) AS safe
    FROM device_behaviour_profile
), g AS (
    SELECT COUNT(*) AS n,
           COALESCE(CAST(ROUND(CAST(AVG(device_speed) AS DECIMAL(24,10)), 2) AS DOUBLE), 0) AS avg_speed,
           COALESCE(MAX(device_speed), 0) AS max_speed
    FROM gps_points WHERE gps_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
)
SELECT CAST(hb + ha + rt AS BIGINT) AS total_alerts, CAST(hb AS BIGINT) AS harsh_braking,
       CAST(ha AS BIGINT) AS harsh_acceleration, CAST(rt AS BIGINT) AS harsh_cornering,
       CAST(n AS BIGINT) AS total_gps_points, CAST(devices AS BIGINT) AS total_devices,
       CAST(safe AS BIGINT) AS safe_drivers, CAST(risky AS BIGINT) AS risky_drivers,
       CASE WHEN safe + risky = 0 THEN 0.0 ELSE round_even(safe / (safe + risky) * 100, 1) END AS safe_driver_pct,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even((hb + ha + rt) / n * 1000, 1) END AS alert_rate_per_1k,
       CAST(avg_speed AS DOUBLE) AS avg_speed_at_alert, CAST(max_speed AS DOUBLE) AS max_speed_at_alert,
       CAST(avg_score AS DOUBLE) AS avg_score
FROM s, p, g
