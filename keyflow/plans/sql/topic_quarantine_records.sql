-- Distinct topic records that do not decode, with the reason of the first failing check.
WITH d AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM sensor_topic
), v AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS s FROM d
), f AS (
  SELECT *, list_transform(string_split(s, ','), lambda x: trim(x, ' ' || chr(9))) AS fs FROM v
), g AS (
  SELECT topic, partition, "offset", "timestamp" AS broker_time, value, s, fs,
         CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(fs[3] AS DOUBLE) END AS temperature
  FROM f
)
SELECT topic, partition, "offset", broker_time, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN s IS NULL THEN 'invalid_utf8'
            WHEN regexp_full_match(s, '[ \t]*') THEN 'blank'
            WHEN len(fs) < 3 THEN 'too_few_fields'
            WHEN fs[1] = '' THEN 'empty_id'
            WHEN ts_ms IS NULL THEN 'bad_timestamp'
            ELSE 'bad_temperature' END AS reason
FROM g
WHERE value IS NULL OR s IS NULL OR regexp_full_match(s, '[ \t]*') OR len(fs) < 3 OR fs[1] = ''
   OR ts_ms IS NULL OR temperature IS NULL OR NOT isfinite(temperature)
