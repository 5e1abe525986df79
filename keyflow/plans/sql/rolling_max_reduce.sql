-- Highest temperature so far per sensor with the current reading's ts.
SELECT seq, id, ts,
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temperature
FROM readings
WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
