"""Cluster embeddings around centroids, with Orchard's search for the nearest centroid.

Every centroid has a list of all others, nearest first. A vector starts at one centroid and
walks down its list. As soon as it meets a nearer centroid, it changes to that one's list;
centroids met before are marked and not measured again. The walk ends once the list is
beyond twice the vector's present distance, for nothing further out can be as near. All
arithmetic is in whole numbers, so results are exact and do not depend on the cluster.

Each round assigns all vectors where they lie. Tasks add up their vectors per cluster, and
only these sums are shuffled.

Defined cases: vectors that are null, of another length, or hold null or non-finite entries
are left out; of centroids equally near the one with the smaller number wins; an empty
cluster keeps its centroid; repeated rows count each; with fewer vectors than clusters each
vector starts one; an empty table gives an empty result. A vector so large that a distance
might not fit 64 bits fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.vectors import grouped_sums, is_finite, map_batches, matrix
from keyflow.session import stored


class NearestCentroid:
    """Orchard's search over a fixed set of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def distance(self, x: np.ndarray, number: np.ndarray) -> np.ndarray:
        difference = x - self.centroids[number]
        return np.einsum("ij,ij->i", difference, difference)

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each row of ``x``.

        All rows walk in step, each along the list of its own present centroid.
        """
        k = len(self.centroids)
        best, at = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = self.distance(x, best)
        met = np.zeros((len(x), k), bool)
        met[:, 0] = True
        walking = np.arange(len(x))
        while len(walking):
            # Squared distances: four times is twice as far.
            inside = self.apart[best[walking], at[walking]] <= 4 * distance[walking]
            walking = walking[inside]
            other = self.lists[best[walking], at[walking]]
            at[walking] += 1
            new = ~met[walking, other]
            rows, other = walking[new], other[new]
            met[rows, other] = True
            far = self.distance(x[rows], other)
            nearer = (far < distance[rows]) | ((far == distance[rows]) & (other < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], at[rows] = other[nearer], far[nearer], 0
            walking = walking[at[walking] < k]
        return best, distance


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dims: int, scale: int) -> DataFrame:
    """``(id, x)`` for the usable vectors, each entry as the whole number below ``scale`` times it."""
    # Differences of two entries, squared and summed over all dimensions, times four, stay within 64 bits.
    limit = isqrt((1 << 58) // dims) // 2
    vector = F.col(f"`{vector_column}`")
    entry = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < limit)
    x = F.when(small, entry).otherwise(F.raise_error(F.lit(f"a vector has entries beyond {limit} after scaling")))
    usable = vectors.where(is_finite(vector) & (F.size(vector) == dims))
    return usable.select(F.col(f"`{id_column}`").alias("id"), x.cast("array<int>").alias("x"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.orderBy(F.asc_nulls_last(drawn), "x").limit(k).select("x").collect()
    return np.array([row["x"] for row in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    dims: int = 64, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` for every usable vector, and the centroids.

    ``distance`` is squared; it and the centroids are in units of ``1 / scale``.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column, dims, scale), "whole-vectors")
    centroids = first_centroids(whole, k, seed)
    schema = f"id {whole.schema['id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        nearest = NearestCentroid(centroids)
        sums = grouped_sums(whole, dims, lambda x: nearest.search(x)[0], len(centroids))
        centroids = centroids.copy()
        for number, (n, total) in sums.items():
            centroids[number] = [part // n for part in total]

    last = NearestCentroid(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = last.search(matrix(batch, "x", dims).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return stored(map_batches(whole, assign, schema), "clusters"), centroids


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the clusters' and the whole inertia."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    totals = {row["cluster"]: row["cluster_inertia"] for row in inertia.collect()}
    known = [(number, total, sum(totals.values()), digests[number]) for number, total in totals.items()]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
