-- Per sensor and 15 s window, the temperature sum and the first-arrived record's seq and ts.
WITH w AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws FROM readings)
SELECT id, make_timestamp(ws * 1000000) AS window_start, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts,
       sum(temperature) AS temp_sum
FROM w GROUP BY id, ws
