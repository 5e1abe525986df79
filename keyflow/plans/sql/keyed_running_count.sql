-- Position of each reading within its sensor in arrival order.
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
FROM readings
