-- Occurrences of each space-separated token.
SELECT word, count(*) AS count
FROM (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
GROUP BY word
