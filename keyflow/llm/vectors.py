"""Helpers for columns of vectors: which rows are usable, batches as matrices, exact sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from keyflow.session import ship_package


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds no null, NaN or infinite entry."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(batch: pa.RecordBatch, name: str, dims: int) -> np.ndarray:
    """The vectors of a column as the rows of a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dims)


def map_batches(table: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    ship_package()
    return table.mapInArrow(work, schema)


def grouped_sums(table: DataFrame, dims: int, group_of: Callable[[np.ndarray], np.ndarray], n_groups: int) -> dict[int, tuple[int, list[int]]]:
    """Per group the number of its vectors and their exact sums by dimension, as whole numbers.

    ``table`` has a column ``x`` of whole numbers. Every task sums up its vectors first; what
    reaches the caller is ``n_groups`` times ``dims`` numbers, however many vectors there are.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n_groups, dims), np.int64), np.zeros(n_groups, np.int64)
        for batch in batches:
            x = matrix(batch, "x", dims).astype(np.int64)
            groups = group_of(x)
            np.add.at(total, groups, x)
            count += np.bincount(groups, minlength=n_groups)
        yield pa.RecordBatch.from_pydict({"group": np.arange(n_groups), "n": count, "sums": list(total)})

    partial = map_batches(table.select("x"), sums, "group long, n long, sums array<long>").where("n > 0")
    number = F.lit(0).cast("decimal(38,0)")
    by_dim = partial.select("group", "n", F.posexplode("sums").alias("dim", "part")).groupBy("group", "dim").agg(
        F.sum("n").alias("n"), F.sum(F.col("part") + number).alias("total")
    )
    found: dict[int, tuple[int, list[int]]] = {}
    for row in by_dim.orderBy("group", "dim").collect():
        found.setdefault(row["group"], (row["n"], []))[1].append(int(row["total"]))
    return found
