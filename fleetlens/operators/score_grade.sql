-- Colour grade of each profile's 30-day average score.
SELECT device_id, score_30day_avg,
       CASE WHEN score_30day_avg IS NULL THEN NULL WHEN score_30day_avg >= 85 THEN 'green'
            WHEN score_30day_avg >= 70 THEN 'yellow' WHEN score_30day_avg >= 50 THEN 'orange' ELSE 'red' END AS grade
FROM device_behaviour_profile
