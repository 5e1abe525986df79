-- Warnings keep their temperature, normal readings carry none.
SELECT seq, id,
       CASE WHEN temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature)) AND temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature)) AND temperature > 30 THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings
