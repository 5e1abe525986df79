-- Every reading with the UTC hour of its event time.
SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour, seq, id, ts, temperature FROM readings
