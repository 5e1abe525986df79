-- Mean of the sensor's last four non-null readings, also rounded half away from zero.
WITH a AS (
  SELECT seq, id,
         CAST(count(*) OVER w AS INTEGER) AS n,
         avg(temperature) OVER w AS avg_temp
  FROM readings
  WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT seq, id, n, avg_temp,
       CASE WHEN NOT (isfinite(avg_temp) OR isinf(avg_temp)) THEN avg_temp
            ELSE CAST(round(TRY_CAST(CAST(avg_temp AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_temp_2dp
FROM a
