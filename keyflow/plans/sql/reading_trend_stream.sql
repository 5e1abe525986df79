-- Usable readings with the sensor's running count, hottest record so far (the earliest of equals) and mean of the last four.
WITH r AS (
  SELECT * FROM readings WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), w AS (
  SELECT *, row_number() OVER s AS n,
         max({'t': temperature, 's': -seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS 3 PRECEDING) AS avg_last_4
  FROM r WINDOW s AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, id, ts, temperature, n, -m.s AS max_seq, m.ts AS max_ts, m.t AS max_temperature, avg_last_4 FROM w
