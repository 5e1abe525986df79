-- Readings whose id starts with sensor_1.
SELECT seq, id, ts, temperature FROM readings WHERE starts_with(id, 'sensor_1')
