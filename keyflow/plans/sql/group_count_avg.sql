-- Count (nulls included) and mean temperature per sensor.
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM readings
GROUP BY id
