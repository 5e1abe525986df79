-- Readings whose window's allowed lateness ran out before they arrived.
WITH c AS (
  SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS wm
  FROM readings
)
SELECT seq, id, ts, temperature FROM c
WHERE wm IS NOT NULL AND wm >= (ws + 15) * 1000 - 1 + 60000
