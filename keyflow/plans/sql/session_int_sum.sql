-- Per sensor, sessions of readings no more than 60 s apart in (ts, seq) order.
WITH o AS (
  SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS pts FROM readings
), s AS (
  SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 60 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 60) * 1000000) AS session_end,
       count(*) AS cnt,
       CAST(sum(CASE WHEN temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
                     THEN CAST(trunc(temperature) AS BIGINT) END) AS BIGINT) AS int_sum
FROM s GROUP BY id, sid
