-- Every reading with its route: high above 30, low otherwise.
SELECT seq, id, ts, temperature,
       CASE WHEN temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature)) AND temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM readings
