-- Mean of non-null temperatures per sensor; NaN if any is NaN.
SELECT id, avg(temperature) AS avg_temp
FROM readings
GROUP BY id
