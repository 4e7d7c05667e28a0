-- Every behaviour profile row unchanged.
SELECT * FROM device_behaviour_profile
