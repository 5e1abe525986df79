-- Alerts of the resumable stream: readings that differ from the sensor's previous non-null reading by 10 or more.
WITH k AS (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM readings WHERE temperature IS NOT NULL
)
SELECT seq, id, prev AS previous_temperature, temperature
FROM k
WHERE prev IS NOT NULL AND (isfinite(prev) OR isinf(prev)) AND (isfinite(temperature) OR isinf(temperature)) AND abs(temperature - prev) >= 10.0
