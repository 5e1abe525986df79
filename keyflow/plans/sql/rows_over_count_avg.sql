-- Count and mean over a reading and the two before it, per sensor in (ts, seq) order.
SELECT seq, id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
