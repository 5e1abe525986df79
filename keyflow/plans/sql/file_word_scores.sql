-- Count of every word in every file, weighted by how few files hold it.
WITH w AS (
  SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines
), c AS (
  SELECT file_name, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY file_name, word
), f AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c
)
SELECT file_name, word, cnt, files, cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score FROM f
