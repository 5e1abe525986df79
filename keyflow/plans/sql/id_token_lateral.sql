-- Each reading joined to the tokens of its id split on underscores.
WITH t AS (
  SELECT seq, id, ts,
         CASE WHEN id = '' THEN ['']
              WHEN rtrim(id, '_') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(id, '_'), '_') END AS toks
  FROM readings
)
SELECT seq, id, ts, CAST(i AS INTEGER) AS pos, toks[i] AS word, CAST(length(toks[i]) AS INTEGER) AS length
FROM t, range(1, len(toks) + 1) AS r(i)
