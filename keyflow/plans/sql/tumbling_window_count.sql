-- Per sensor and 5 s window, the window end in ms and the row count.
WITH w AS (SELECT *, ts - ((ts % 5) + 5) % 5 AS ws FROM readings)
SELECT id, (ws + 5) * 1000 AS window_end_ms, count(*) AS cnt
FROM w GROUP BY id, ws
