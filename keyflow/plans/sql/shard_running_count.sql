-- Running count of distinct records per topic partition in offset order.
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM sensor_topic)
SELECT partition, "offset", count(*) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS n
FROM d
