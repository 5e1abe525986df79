-- Per sensor, the text of the non-null temperature with the highest seq (values between 1e-3 and 1e7).
WITH last AS (
  SELECT id, arg_max(temperature, seq) AS t FROM readings WHERE temperature IS NOT NULL GROUP BY id
)
SELECT id AS field,
       CASE WHEN NOT (isfinite(t) OR isinf(t)) THEN 'NaN'
            WHEN contains(CAST(t AS VARCHAR), '.') THEN CAST(t AS VARCHAR)
            ELSE CAST(t AS VARCHAR) || '.0' END AS value
FROM last
