-- Per sensor and 15 s window, the coldest usable record; the lowest seq wins a tie.
WITH w AS (
  SELECT *, ts - ((ts % 15) + 15) % 15 AS ws FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), m AS (
  SELECT id, ws, min({'t': temperature, 's': seq, 'ts': ts}) AS b FROM w GROUP BY id, ws
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       b.s AS seq, b.ts AS ts, b.t AS temperature
FROM m
