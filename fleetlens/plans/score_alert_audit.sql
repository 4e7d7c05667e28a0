WITH scored AS (
    SELECT device_id, score_date AS day, total_hb, total_ha, total_rt FROM driver_daily_scores
    QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id, score_date ORDER BY updated_at DESC NULLS LAST) = 1
), seen AS (
    SELECT device_id, CAST(timezone('UTC', gps_time) AS DATE) AS day, COUNT(*) FILTER (WHERE alert = 'HB') AS hb,
           COUNT(*) FILTER (WHERE alert = 'HA') AS ha, COUNT(*) FILTER (WHERE alert = 'RT') AS rt
    FROM (SELECT DISTINCT * EXCLUDE (event_id, received_at) FROM gps_points) GROUP BY ALL
)
SELECT device_id, day, total_hb AS scored_hb, total_ha AS scored_ha, total_rt AS scored_rt,
       hb AS seen_hb, ha AS seen_ha, rt AS seen_rt,
       CASE WHEN total_hb IS NULL THEN 'unscored' WHEN hb IS NULL THEN 'no_points'
            WHEN total_hb = hb AND total_ha = ha AND total_rt = rt THEN 'match' ELSE 'differs' END AS finding
FROM scored FULL JOIN seen USING (device_id, day)
