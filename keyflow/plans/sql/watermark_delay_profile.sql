-- How many readings need which watermark delay to be on time for their 15 s window.
WITH s AS (
  SELECT ts - ((ts % 15) + 15) % 15 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM readings
), d AS (
  SELECT greatest(0, coalesce(seen - (ws + 14), 0)) AS delay_s, count(*) AS cnt FROM s GROUP BY 1
)
SELECT delay_s, cnt, (sum(cnt) OVER () - sum(cnt) OVER (ORDER BY delay_s))::BIGINT AS still_late,
       (sum(cnt) OVER () - sum(cnt) OVER (ORDER BY delay_s)) / sum(cnt) OVER () AS late_share
FROM d
