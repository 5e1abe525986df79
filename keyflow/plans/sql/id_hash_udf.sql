-- hashCode(id) * 23 with 32-bit wraparound: fold h * 31 + unit over UTF-16 code units.
WITH u AS (
  SELECT seq, id,
         CASE WHEN id = '' THEN CAST([] AS BIGINT[]) ELSE
         flatten(list_transform(string_split(id, ''), lambda c:
             CASE WHEN unicode(c) < 65536 THEN [CAST(unicode(c) AS BIGINT)]
                  ELSE [CAST(55296 + ((unicode(c) - 65536) >> 10) AS BIGINT),
                        CAST(56320 + ((unicode(c) - 65536) & 1023) AS BIGINT)] END)) END AS units
  FROM readings
)
SELECT seq, id,
       CAST(((list_reduce(list_prepend(CAST(0 AS BIGINT), units), lambda h, x: (h * 31 + x) % 4294967296) * 23
              + 2147483648) % 4294967296) - 2147483648 AS INTEGER) AS hash_code
FROM u
