"""Routing: split a stream by a predicate, tag branches and merge streams.

Routes are a column, not separate jobs: one pass tags every record, and sinks
write each route to its own output (see ``keyflow.sinks.files.write_routes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH, LOW = "high", "low"


def is_high(threshold: float = 30.0, temperature: str = "temperature") -> Column:
    """Strictly above the threshold; null and NaN are never high."""
    t = F.col(temperature)
    return F.coalesce(t.isNotNull() & ~F.isnan(t) & (t > F.lit(threshold)), F.lit(False))


def with_route(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tag each record ``high`` (above the threshold) or ``low`` (everything else)."""
    return readings.withColumn("route", F.when(is_high(threshold), F.lit(HIGH)).otherwise(F.lit(LOW)))


def select_routes(tagged: DataFrame, *routes: str) -> DataFrame:
    """Keep the records of the given routes."""
    return tagged.where(F.col("route").isin(list(routes)))


def high_warning_merge(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Merge the high and low branches, each mapped to its own shape.

    Warnings keep the temperature, normals carry none. Both maps are applied in
    one pass over the input instead of scanning it once per branch.
    """
    high = is_high(threshold)
    return readings.select(
        "seq",
        "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal")).alias("status"),
    )


def union_high_low_all(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """The high branch, the low branch and the full stream merged, duplicates kept.

    Generated from one scan: each record yields its own branch and ``all``.
    """
    branch = F.when(is_high(threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    return readings.select(
        "seq", F.explode(F.array(branch, F.lit("all"))).alias("branch"), "id", "ts", "temperature"
    )
