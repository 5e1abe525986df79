-- Highest event time (ms) among earlier arrivals, minus 2 s.
SELECT seq,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS wm_before_ms
FROM readings
