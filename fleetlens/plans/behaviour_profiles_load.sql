-- Device dimension: profile rows whose device_id is present and unique.
SELECT * FROM device_behaviour_profile
WHERE device_id IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY device_id) = 1
