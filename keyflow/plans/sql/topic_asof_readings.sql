-- Every good topic record with its sensor's latest usable reading at or before it.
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
), u AS (
  SELECT id, ts, seq, temperature, ts * 1000 AS at, row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) AS n
  FROM readings WHERE temperature IS NOT NULL AND (isfinite(temperature) OR isinf(temperature))
), latest AS (
  SELECT * FROM u WHERE n = 1
)
SELECT g.topic, g.partition, g."offset", g.id, g.ts_ms, g.temperature, l.seq AS ref_seq, l.ts AS ref_ts,
       l.temperature AS ref_temperature, g.temperature - l.temperature AS diff
FROM good g ASOF LEFT JOIN latest l ON g.id = l.id AND g.ts_ms >= l.at
