"""As-of joins: the row in force at a given moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import Running, running_aggregates


def latest_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_order: Sequence[str], fields: Sequence[str], name: str = "match"
) -> DataFrame:
    """Add ``name`` to every row of ``left``: its key's latest row of ``right`` at or before ``left_time``.

    Times are whole numbers in one unit, the first of ``right_order`` is the time of ``right``,
    and the other columns decide among equal times. The match is a struct of ``fields``, null if there is none.
    Both tables are merged into one sequence per key and the latest row of ``right`` is carried
    along as a running maximum, so no pairs are built and large keys are spread over many tasks.
    """
    found = F.struct(*right_order, *[c for c in fields if c not in right_order])
    asked = [c for c in left.columns if c != key]
    rows = right.select(F.col(key).alias("_key"), F.col(right_order[0]).alias("_at"), F.lit(0).alias("_side"), found.alias("_found"))
    asks = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.lit(1).alias("_side"), F.struct(*asked).alias("_asks"))
    # On equal times rows of the right table come first.
    both = rows.unionByName(asks, allowMissingColumns=True)
    carried = running_aggregates(both, ["_key"], ["_at", "_side"], [Running("_latest", "max", F.col("_found"))])
    columns = [F.col("_key" if c == key else f"_asks.{c}").alias(c) for c in left.columns]
    match = F.when(F.col("_latest").isNotNull(), F.struct(*[F.col(f"_latest.{c}").alias(c) for c in fields]))
    return carried.where(F.col("_side") == 1).select(*columns, match.alias(name))
