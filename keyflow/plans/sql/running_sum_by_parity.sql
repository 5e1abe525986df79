-- Running sum of ts keyed by ts modulo 2 (sign of the dividend).
SELECT seq, CAST(ts % 2 AS INTEGER) AS parity,
       CAST(sum(ts) OVER (PARTITION BY ts % 2 ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM readings
