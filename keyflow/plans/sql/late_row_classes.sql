-- Lateness class of each reading for 15 s windows, 2 s delay and 60 s allowed lateness.
WITH c AS (
  SELECT seq, id, ts, ts - ((ts % 15) + 15) % 15 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS wm
  FROM readings
)
SELECT seq, id, ts, make_timestamp(ws * 1000000) AS window_start,
       CASE WHEN wm IS NULL OR wm < (ws + 15) * 1000 - 1 THEN 'on_time'
            WHEN wm < (ws + 15) * 1000 - 1 + 60000 THEN 'late'
            ELSE 'too_late' END AS class
FROM c
