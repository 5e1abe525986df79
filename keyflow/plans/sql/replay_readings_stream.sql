-- Every reading, unchanged.
SELECT seq, id, ts, temperature FROM readings
