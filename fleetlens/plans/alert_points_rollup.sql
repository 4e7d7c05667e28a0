-- The readings carrying an alert code HB, HA or RT, all columns unchanged.
SELECT * FROM gps_points WHERE alert IN ('HB', 'HA', 'RT')
