-- Daily score rows per score band; null scores fall in 0-24.
SELECT CASE WHEN current_score >= 90 THEN '90-100' WHEN current_score >= 75 THEN '75-89'
            WHEN current_score >= 50 THEN '50-74' WHEN current_score >= 25 THEN '25-49' ELSE '0-24' END AS band,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM driver_daily_scores GROUP BY 1
