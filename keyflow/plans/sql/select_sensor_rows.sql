-- The temperatures of sensor_1.
SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'
