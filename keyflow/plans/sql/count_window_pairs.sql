-- Every two consecutive non-null readings of a sensor folded into one.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM readings WHERE temperature IS NOT NULL
)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, id || id AS ids,
       CAST(sum(ts) AS BIGINT) AS ts_sum, sum(temperature) AS temp_sum
FROM k
GROUP BY id, (rn - 1) // 2
HAVING count(*) = 2
