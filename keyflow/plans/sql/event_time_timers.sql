-- Distinct per-sensor timers at ts + 10 s.
SELECT DISTINCT id, ts + 10 AS fire_ts FROM readings
