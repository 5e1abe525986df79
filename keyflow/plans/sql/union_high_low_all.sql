-- The high branch, the low branch and all readings, duplicates kept.
SELECT seq, CASE WHEN temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature)) AND temperature > 30 THEN 'high' ELSE 'low' END AS branch,
       id, ts, temperature FROM readings
UNION ALL
SELECT seq, 'all' AS branch, id, ts, temperature FROM readings
