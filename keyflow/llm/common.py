"""Helpers shared by the corpus operators: words, row keys, bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: White space between words: the blank and the control characters from tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text (an empty list for null)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def text_key(text: Column) -> Column:
    """With ``doc_id`` this names a row by content, so null or repeated ids stay apart
    unless the rows are copies of each other, which share every result."""
    return F.xxhash64(text)


def broadcast_if_small(table: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows; a larger one is
    left to a shuffled join, where adaptive execution splits hot keys."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table
