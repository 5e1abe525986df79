-- Per sensor and 10 s window, the hottest usable record; the lowest seq wins a tie.
WITH w AS (
  SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), m AS (
  SELECT id, ws, max({'t': temperature, 'ns': -seq, 'ts': ts}) AS b FROM w GROUP BY id, ws
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, -(b.ns) AS seq, b.ts AS ts, b.t AS temperature FROM m
