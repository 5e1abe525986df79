"""Word scores of files; all lines are made up for the test."""

import math

from keyflow.operators.text import FILE_WORDS_SQL, word_scores
from keyflow.sources.tables import TEXT_LINES_SCHEMA


def test_lines_are_split_without_a_join(spark):
    lines = spark.createDataFrame([("a", 1, " to  be"), ("a", 2, "be "), ("b", 1, "to"), ("c", 1, "")], TEXT_LINES_SCHEMA)
    found = {(r.file_name, r.word): (r.cnt, r.files, round(r.score, 9)) for r in word_scores(lines).collect()}
    rare, common = math.log(3), math.log(3 / 2)
    assert found == {("a", "to"): (1, 2, round(common, 9)), ("a", "be"): (2, 1, round(2 * rare, 9)), ("b", "to"): (1, 2, round(common, 9))}
    plan = spark.sql(FILE_WORDS_SQL, lines=lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
