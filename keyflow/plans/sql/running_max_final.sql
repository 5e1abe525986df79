-- Highest usable temperature per sensor and ts of its last-arrived usable reading.
SELECT id, max(temperature) AS max_temperature, arg_max(ts, seq) AS last_ts
FROM readings
WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
GROUP BY id
