-- Hottest record so far per sensor; the lowest seq wins a tie.
SELECT seq, id, -(m.ns) AS max_seq, m.ts AS max_ts, m.t AS max_temperature
FROM (
  SELECT seq, id,
         max({'t': temperature, 'ns': -seq, 'ts': ts})
           OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
  FROM readings
  WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
)
