-- The last five non-null temperatures of the sensor after each reading, oldest first.
SELECT seq, id,
       list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent
FROM readings
WHERE temperature IS NOT NULL
