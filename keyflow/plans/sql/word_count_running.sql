-- Every token with its word's count so far in (file_name, line_no, pos) order.
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), u AS (
  SELECT file_name, line_no, CAST(i AS INTEGER) AS pos, toks[i] AS word
  FROM t, range(1, len(toks) + 1) AS r(i)
)
SELECT file_name, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM u
