-- Target rows that an upsert of the highest source temperature per id inserts or changes.
WITH s AS (SELECT id, max(temp) AS new_temp FROM sensor_temp GROUP BY id)
SELECT s.id, CASE WHEN c.id IS NULL THEN 'insert' ELSE 'update' END AS change, c.temp AS old_temp, s.new_temp
FROM s LEFT JOIN sensor_temp_copy c ON s.id = c.id
WHERE c.id IS NULL OR c.temp IS DISTINCT FROM s.new_temp
