"""Batch jobs over ``text_lines``: word counts and line lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import text
from keyflow.session import prepare
from keyflow.sources.tables import text_lines


def word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all text lines."""
    prepare(spark)
    return text.word_count(text_lines(spark, tables_dir))


def word_count_running_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its word's count so far, in (file_name, line_no, pos) order."""
    prepare(spark)
    return text.running_word_count(text_lines(spark, tables_dir))


def file_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every file with its count there and how characteristic it is of the file."""
    prepare(spark)
    return text.word_scores(text_lines(spark, tables_dir))


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every text line in code points."""
    prepare(spark)
    return text.line_lengths(text_lines(spark, tables_dir))
