"""Text operators: tokens, word counts, line lengths and field explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import split_drop_trailing
from keyflow.operators.ordered import BUCKET
from keyflow.session import stored

# Rows per range when text lines are cut into ordered ranges for running counts.
LINES_PER_RANGE = 1 << 16


def tokens(lines: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token of each line: the line's columns, ``pos`` (1-based) and ``word``.

    Only ``sep`` separates; trailing empty tokens are dropped, leading and inner
    ones are kept as '' and an empty line gives one '' token. Tokens are verbatim.
    """
    return lines.select("*", F.posexplode(split_drop_trailing(F.col("value"), sep))).select(
        *[c for c in lines.columns], (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all lines (partial counts combine map-side)."""
    words = lines.select(F.explode(split_drop_trailing(F.col("value"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """For every token in (file_name, line_no, pos) order, the word's count so far.

    Lines are first range-partitioned on (file_name, line_no), which gives each
    row a range number that grows with the order. A frequent word is then
    counted per range, its counts are prefixed over the small range table, and a
    window over (word, range) finishes the count; no task holds all occurrences
    of a word.
    """
    if num_ranges is None:
        n = lines.count()
        num_ranges = max(1, min(1 << 15, -(-n // LINES_PER_RANGE)))
    ranged = (
        lines.select("file_name", "line_no", "value")
        .repartitionByRange(num_ranges, "file_name", "line_no")
        .withColumn(BUCKET, F.spark_partition_id().cast("long"))
    )
    toks = tokens(ranged).select("file_name", "line_no", "pos", "word", BUCKET)
    return _running_count_in_ranges(toks)


def _running_count_in_ranges(toks: DataFrame) -> DataFrame:
    per_range = toks.groupBy("word", BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("word").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carries = per_range.select("word", BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    joined = toks.join(carries, on=["word", BUCKET], how="inner")
    inside = Window.partitionBy("word", BUCKET).orderBy("file_name", "line_no", "pos")
    return joined.select(
        "file_name",
        "line_no",
        "pos",
        "word",
        (F.col("_carry") + F.row_number().over(inside)).cast("long").alias("running_count"),
    )


#: Splits a line at single spaces, as a table function for SQL. Empty words are filtered out inside the
#: call: with a WHERE clause Spark would join the words back to their lines instead of exploding each line.
WORDS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION words(line STRING) RETURNS TABLE (word STRING)
RETURN SELECT word FROM explode(filter(split(line, ' ', -1), w -> w <> '')) AS t(word)
"""

FILE_WORDS_SQL = """
SELECT file_name, word, count(*) AS cnt FROM {lines}, LATERAL words(value) GROUP BY file_name, word
"""

WORD_SCORES_SQL = """
SELECT file_name, word, cnt, files, cnt * ln((SELECT count(DISTINCT file_name) FROM {lines}) / files) AS score
FROM {counts} JOIN (SELECT word, count(*) AS files FROM {counts} GROUP BY word) USING (word)
"""


def word_scores(lines: DataFrame) -> DataFrame:
    """How characteristic each word is of each file: its count there times ln(files / files with the word)."""
    spark = lines.sparkSession
    spark.sql(WORDS_FUNCTION_SQL)
    counts = stored(spark.sql(FILE_WORDS_SQL, lines=lines), "file-words")
    return spark.sql(WORD_SCORES_SQL, lines=lines, counts=counts)


def line_lengths(lines: DataFrame) -> DataFrame:
    """Length of every line in Unicode code points, nothing trimmed."""
    return lines.select("file_name", "line_no", F.length("value").cast("int").alias("length"))


def explode_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """One row per ``sep``-separated field of each line, trailing empty fields dropped."""
    return lines.select(
        "file_name", "line_no", F.posexplode(split_drop_trailing(F.col("value"), sep)).alias("_p", "field")
    ).select("file_name", "line_no", (F.col("_p") + 1).cast("int").alias("pos"), "field")


def id_tokens(readings: DataFrame, sep: str = "_") -> DataFrame:
    """Lateral join of each reading to the tokens of its id and each token's length."""
    return readings.select(
        "seq", "id", "ts", F.posexplode(split_drop_trailing(F.col("id"), sep)).alias("_p", "word")
    ).select("seq", "id", "ts", (F.col("_p") + 1).cast("int").alias("pos"), "word", F.length("word").cast("int").alias("length"))


# The same lateral join in SQL, over a readings view and a registered split.
ID_TOKENS_SQL = r"""
SELECT r.seq, r.id, r.ts, CAST(t.pos + 1 AS INT) AS pos, t.word, CAST(length(t.word) AS INT) AS length
FROM {view} AS r,
LATERAL posexplode(
  CASE WHEN r.id = '' THEN array('')
       WHEN regexp_replace(r.id, '(?:_)+\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>)
       ELSE split(regexp_replace(r.id, '(?:_)+\\z', ''), '_', -1) END
) AS t(pos, word)
"""


def starts_with(readings: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Records whose id begins with exactly ``prefix`` (case-sensitive, untrimmed)."""
    return readings.where(F.col("id").startswith(prefix))

