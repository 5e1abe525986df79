-- Unbroken runs of readings above 30 degrees per sensor in (ts, seq) order.
WITH u AS (
  SELECT *, temperature > 30 AS hot FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), n AS (
  SELECT *, count(*) FILTER (NOT hot) OVER w AS run, lead(ts) OVER w AS next_ts, lead(hot) OVER w AS next_hot
  FROM u WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT arg_min(seq, (ts, seq)) AS first_seq, id, min(ts) AS started_at,
       max(next_ts) FILTER (NOT next_hot) AS ended_at, count(*) AS cnt, max(temperature) AS peak
FROM n WHERE hot GROUP BY id, run
