-- Comma-separated fields of every landed line, trailing empty fields dropped.
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM sensor_lines
)
SELECT file_name, line_no, CAST(i AS INTEGER) AS pos, f[i] AS field
FROM t, range(1, len(f) + 1) AS r(i)
