-- Firings of the coldest-record 15 s window with 2 s delay and 60 s lateness: one per window
-- with on-time rows (all of them), then one per late row (everything joined so far).
WITH c AS (
  SELECT seq, id, ts, temperature, ts - ((ts % 15) + 15) % 15 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS wm
  FROM readings
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < (ws + 15) * 1000 - 1 THEN 0
                 WHEN wm < (ws + 15) * 1000 - 1 + 60000 THEN 1
                 ELSE 2 END AS cls
  FROM c
), j AS (
  SELECT * FROM k WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature)) AND cls < 2
), f AS (
  SELECT id, ws, cls,
         min({'t': temperature, 's': seq, 'ts': ts})
           OVER (PARTITION BY id, ws ORDER BY cls, seq ROWS UNBOUNDED PRECEDING) AS m,
         sum(CASE WHEN cls = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id, ws) AS n_on,
         row_number() OVER (PARTITION BY id, ws ORDER BY cls, seq) AS pos
  FROM j
)
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       CAST(CASE WHEN cls = 0 THEN 1 ELSE (CASE WHEN n_on > 0 THEN 1 ELSE 0 END) + pos - n_on END AS INTEGER) AS emit_no,
       m.s AS min_seq, m.ts AS min_ts, m.t AS min_temperature
FROM f
WHERE (cls = 0 AND pos = n_on) OR cls = 1
