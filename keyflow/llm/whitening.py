"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Every task reduces its centred vectors to one triangular matrix, block by block (QR), so a
task holds two blocks at most. The triangles of all tasks are stacked and reduced in the same
way until one is left; it has the covariance of the whole table. Its singular values and
directions come from :mod:`keyflow.llm.bidiagonal`. No covariance matrix is formed, which
would lose half the digits.

Defined cases: vectors that are null or hold null or non-finite entries are left out, and so
are those of another length than most (of lengths equally common, the longest); repeated rows
count each; directions without variance have no component, so equal vectors, a single one or
an empty table give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.bidiagonal import singular_directions
from keyflow.llm.vectors import grouped_sums, is_finite, map_batches, matrix
from keyflow.session import ship_package, stored


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector less the mean, in whole numbers."""
    return n * x.astype(np.int64) - sums


def _reduce(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([triangle, rows]), mode="r")


def triangle_of(whole: DataFrame, dims: int, n: int, sums: np.ndarray, fan_in: int = 64) -> np.ndarray:
    """A matrix ``r`` of at most ``dims`` rows: ``r.T @ r`` is the scatter of all centred vectors ``x``."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for batch in batches:
            r = _reduce(r, _centred(matrix(batch, "x", dims), n, sums) / n)
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def merged(table: pa.Table) -> pa.Table:
        r = np.zeros((0, dims))
        for part in table.column("r").to_pylist():
            r = _reduce(r, np.array(part).reshape(-1, dims))
        return pa.table({"r": [r.ravel()]})

    parts = stored(map_batches(whole.select("x"), reduced, "r array<double>"), "triangles")
    while (left := parts.count()) > fan_in:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-left // fan_in))).alias("group")
        ship_package()
        parts = stored(parts.groupBy(group).applyInArrow(merged, "r array<double>"), "triangles")
    r = np.zeros((0, dims))
    for row in parts.orderBy("r").collect():
        r = _reduce(r, np.array(row["r"]).reshape(-1, dims))
    return r


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    components: int = 8, scale: int = 1024, offset: int = 100_000,
) -> tuple[DataFrame, int, list[float]]:
    """``(id, deviation, whitened)`` for every usable vector, their number, and the share of variance of each component.

    Entries are taken as whole numbers, ``scale`` times the entry rounded down, plus ``offset``.
    ``deviation`` is the exact sum over all dimensions of the squares of ``n * x`` less the sum of all ``x``.
    """
    vector = F.col(f"`{vector_column}`")
    usable = vectors.where(is_finite(vector)).select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector"))
    length = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = length["dims"] if length else 0
    entry = F.transform("vector", lambda x: F.floor(x.cast("double") * scale) + offset)
    whole = stored(usable.where(F.size("vector") == dims).select("id", entry.alias("x")), "whole-vectors")
    schema = f"id {whole.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"

    n, total = grouped_sums(whole, dims, lambda x: np.zeros(len(x), np.int64), 1).get(0, (0, []))
    sums = np.array(total, np.int64)
    r = triangle_of(whole, dims, n, sums) if n else np.zeros((0, dims))
    square = np.zeros((dims, dims))
    square[: len(r)] = r
    values, directions = singular_directions(square, components) if dims else (np.empty(0), np.empty((0, 0)))
    project = directions.T / (values / np.sqrt(max(n, 1)))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _centred(matrix(batch, "x", dims), n, sums)
            # Squares that may not fit 64 bits are summed as Python's whole numbers.
            exact = off if np.abs(off).max() < np.sqrt(2.0**62 / dims) else off.astype(object)
            deviation = [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(off / n @ project), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    shares = (values**2 / (r**2).sum()).tolist() if len(values) else []
    return stored(map_batches(whole, projected, schema), "whitened"), n, shares


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity."""
    at = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    means = whitened.agg(*[F.avg(x) for x in at]).first() if components else []
    row = whitened.agg(*[F.avg((at[i] - means[i]) * (at[j] - means[j])) for i, j in pairs]).first() if components else []
    return max((abs(value - (i == j)) for value, (i, j) in zip(row, pairs)), default=0.0)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """Every embedding on its up to eight main components, one row per component.

    ``deviation`` is null where it does not fit 64 bits.
    """
    whitened, n, shares = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    error = identity_error(whitened, len(shares))
    explained = F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), F.col("at"))
    listed = whitened.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return listed.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
