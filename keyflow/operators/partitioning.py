"""Placing records on tasks by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def by_key(df: DataFrame, *keys: str | Column, partitions: int | None = None) -> DataFrame:
    """Hash-partition so all records of a key share a task (what keyed operators need)."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
