-- Retract stream of the per-sensor (count, mean): an addition per reading, and a
-- retraction of the previous result for every reading after a sensor's first.
WITH r AS (
  SELECT seq, id,
         count(*) OVER w AS cnt,
         avg(temperature) OVER w AS avg_temp
  FROM readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
), p AS (
  SELECT *, lag(cnt) OVER (PARTITION BY id ORDER BY seq) AS prev_cnt,
            lag(avg_temp) OVER (PARTITION BY id ORDER BY seq) AS prev_avg
  FROM r
)
SELECT seq, true AS is_add, id, cnt, avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, prev_cnt AS cnt, prev_avg AS avg_temp FROM p WHERE prev_cnt IS NOT NULL
