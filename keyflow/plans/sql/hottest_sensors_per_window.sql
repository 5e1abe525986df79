-- The three hottest sensors of every 10 s window by their hottest usable record.
WITH w AS (
  SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), m AS (
  SELECT id, ws, max({'t': temperature, 'ns': -seq, 'ts': ts}) AS b FROM w GROUP BY id, ws
), r AS (
  SELECT *, rank() OVER (PARTITION BY ws ORDER BY b.t DESC) AS rank FROM m
)
SELECT make_timestamp(ws * 1000000) AS window_start, rank, id, -(b.ns) AS seq, b.ts AS ts, b.t AS temperature
FROM r WHERE rank <= 3
