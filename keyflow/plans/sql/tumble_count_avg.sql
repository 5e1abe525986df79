-- Per sensor and 10 s window: window end, row count and mean temperature.
WITH w AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings)
SELECT id, make_timestamp((ws + 10) * 1000000) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM w GROUP BY id, ws
