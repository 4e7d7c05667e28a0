WITH points AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id) > 1 AS copied FROM gps_points
), scores AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, score_date) > 1 AS replaced FROM driver_daily_scores
), judged AS (
    SELECT 'gps_points' AS table_name, UNNEST([
        {'name': 'missing_position', 'bad': latitude IS NULL OR longitude IS NULL},
        {'name': 'bad_position', 'bad': abs(latitude) > 90 OR abs(longitude) > 180},
        {'name': 'zero_position', 'bad': latitude = 0 AND longitude = 0},
        {'name': 'missing_speed', 'bad': device_speed IS NULL},
        {'name': 'bad_speed', 'bad': device_speed < 0 OR device_speed > 180},
        {'name': 'future_time', 'bad': gps_time > received_at},
        {'name': 'old_time', 'bad': epoch_us(received_at) - epoch_us(gps_time) > 259200000000},
        {'name': 'replay', 'bad': copied}]) AS judged
    FROM points
    UNION ALL
    SELECT 'driver_daily_scores', UNNEST([
        {'name': 'missing_score', 'bad': current_score IS NULL},
        {'name': 'replaced_version', 'bad': replaced},
        {'name': 'no_profile', 'bad': device_id NOT IN (SELECT device_id FROM device_behaviour_profile)}])
    FROM scores
    UNION ALL
    SELECT 'device_behaviour_profile', {'name': 'unknown_risk', 'bad': risk_category IS NULL
        OR NOT regexp_full_match(lower(risk_category), '\s*(low|medium|high|critical)\s*')}
    FROM device_behaviour_profile
)
SELECT table_name, judged.name AS check_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE judged.bad) AS bad_rows
FROM judged GROUP BY ALL
