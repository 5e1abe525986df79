-- Windows of 15 s whose coldest reading came too late to be published.
WITH c AS (
  SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS wm
  FROM readings
), m AS (
  SELECT id, ws,
         min({'t': temperature, 's': seq, 'ts': ts}) FILTER (wm IS NULL OR wm < (ws + 15) * 1000 - 1 + 60000) AS p,
         min({'t': temperature, 's': seq, 'ts': ts}) AS r
  FROM c WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
  GROUP BY id, ws
)
SELECT id, make_timestamp(ws * 1000000) AS window_start, p.s AS published_seq, p.t AS published_temperature,
       r.s AS seq, r.ts AS ts, r.t AS temperature
FROM m WHERE p.s IS DISTINCT FROM r.s
