-- Last-arrived temperature per sensor as text (values between 1e-3 and 1e7).
WITH d AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM sensor_topic
), v AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS s FROM d
), f AS (
  SELECT *, list_transform(string_split(s, ','), lambda x: trim(x, ' ' || chr(9))) AS fs FROM v
), g AS (
  SELECT topic, partition, "offset", "timestamp" AS broker_time, fs[1] AS id,
         CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(fs[3] AS DOUBLE) END AS temperature,
         s, len(fs) AS nf
  FROM f
), good AS (
  SELECT * FROM g
  WHERE s IS NOT NULL AND NOT regexp_full_match(s, '[ \t]*') AND nf >= 3 AND id <> ''
    AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND isfinite(temperature)
)
, last AS (
  SELECT id, arg_max(temperature, (broker_time, partition, "offset")) AS t FROM good GROUP BY id
)
SELECT id AS field,
       CASE WHEN contains(CAST(t AS VARCHAR), '.') THEN CAST(t AS VARCHAR) ELSE CAST(t AS VARCHAR) || '.0' END AS value
FROM last
