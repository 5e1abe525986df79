-- Per sensor and 5 s window, the sum of integer-truncated usable temperatures.
WITH w AS (
  SELECT *, ts - ((ts % 5) + 5) % 5 AS ws FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       CAST(sum(CAST(trunc(temperature) AS BIGINT)) AS BIGINT) AS int_sum
FROM w GROUP BY id, ws
