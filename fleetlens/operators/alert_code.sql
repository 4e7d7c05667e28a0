WITH spellings AS (
    SELECT alert, COUNT(*) AS rows, regexp_replace(alert, '^\s+|\s+$', '', 'g') AS text
    FROM gps_points WHERE alert IS NOT NULL GROUP BY alert
), coded AS (
    SELECT *, CASE WHEN regexp_matches(lower(text), 'brak|^hb$') THEN 'HB'
                   WHEN regexp_matches(lower(text), 'accel|^ha$') THEN 'HA'
                   WHEN regexp_matches(lower(text), 'turn|corner|^rt$') THEN 'RT' END AS alert_code
    FROM spellings
)
SELECT alert, alert_code,
       CASE alert_code WHEN 'HB' THEN 'harsh_braking' WHEN 'HA' THEN 'harsh_acceleration'
                       WHEN 'RT' THEN 'harsh_cornering' ELSE text END AS alert_type, rows
FROM coded
