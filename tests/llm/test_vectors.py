"""Clustering and whitening of embeddings against plain numpy."""

from hashlib import sha256

import numpy as np
import pytest

from keyflow.llm import bidiagonal, whitening
from keyflow.llm.centroids import NearestCentroid, cluster_vectors
from keyflow.llm.whitening import identity_error, whiten

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, id STRING, x STRING, cluster STRING"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", None) for i, v in vectors], SCHEMA).repartition(5)


def test_search_finds_the_nearest_centroid_and_the_first_of_equals():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-9, 9, (30, 3))
    centroids[17] = centroids[4]
    points = rng.integers(-12, 12, (2000, 3))
    apart = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = NearestCentroid(centroids).search(points)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(vectors, k, rounds, scale=256):
    x = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * scale).astype(int)
    order = sorted(range(len(x)), key=lambda i: sha256(f"2:{vectors[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]]
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        for c in set(cluster.tolist()) if turn < rounds else ():
            members = x[cluster == c]
            centroids[c] = [int(total) // len(members) for total in members.sum(axis=0)]
    return {i: (int(c), int(d)) for (i, _), c, d in zip(vectors, cluster, apart.min(axis=1))}, centroids


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=4) + 3 * (i % 5)).tolist()) for i in range(300)]
    vectors += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(150)]
    unusable = [(2000, None), (2001, [1.0, 2.0]), (2002, [1.0, None, 1.0, 1.0]), (2003, [float("nan")] * 4), (2004, [float("inf")] * 4)]
    found, centroids = cluster_vectors(table(spark, vectors + unusable), dims=4, k=12, rounds=3)
    want, want_centroids = plain_clusters(vectors, 12, 3)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert (centroids == want_centroids).all()


def test_few_or_no_vectors(spark):
    found, centroids = cluster_vectors(table(spark, [(7, [1.0, 2.0])]), dims=2)
    assert [tuple(r) for r in found.collect()] == [(7, 0, 0)] and centroids.tolist() == [[256, 512]]
    assert cluster_vectors(table(spark, [(7, None)]), dims=2)[0].count() == 0


@pytest.mark.parametrize("kind", ["random", "equal values", "rank two", "graded"])
def test_singular_directions(kind):
    rng = np.random.default_rng(3)
    a = {
        "random": rng.normal(size=(20, 20)),
        "equal values": np.linalg.qr(rng.normal(size=(9, 9)))[0] @ np.diag([5, 5, 5, 2, 2, 1, 1, 1, 1]),
        "rank two": rng.normal(size=(10, 2)) @ rng.normal(size=(2, 10)),
        "graded": np.diag(10.0 ** -np.arange(10)) @ rng.normal(size=(10, 10)),
    }[kind]
    values, directions = bidiagonal.singular_directions(a, 20)
    want = np.linalg.svd(a, compute_uv=False)
    want = want[want > 1e-11 * want[0]]
    assert np.allclose(values, want, rtol=1e-11, atol=0)
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-11)
    assert np.allclose(np.linalg.norm(a @ directions.T, axis=0), values, atol=1e-11 * want[0])


def test_whitened_vectors_match_the_covariance(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    vectors = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    vectors += [(1000 + i, [2.0] * 6) for i in range(200)]
    found, n, shares = whiten(table(spark, vectors), components=4)
    rows = {r["id"]: r for r in found.collect()}
    used = [(i, v) for i, v in vectors if v and len(v) == 6 and None not in v]
    x = np.floor(np.array([v for _, v in used], np.float32).astype(float) * 1024).astype(int) + 100_000
    assert n == len(used) == len(rows)
    values, directions = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert np.allclose(shares, values[:4] / values.sum(), rtol=1e-9)
    want = (x - x.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs([rows[i]["whitened"] for i, _ in used]), np.abs(want), atol=1e-9)
    assert [int(rows[i]["deviation"]) for i, _ in used] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(found, 4) < 1e-9


def test_triangles_of_many_tasks_are_merged_in_steps(spark):
    x = np.random.default_rng(5).integers(-99, 99, (64, 3))
    whole = spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>").repartition(16)
    r = whitening.triangle_of(whole, 3, len(x), x.sum(axis=0), fan_in=3)
    centred = x - x.mean(axis=0)
    assert np.allclose(r.T @ r, centred.T @ centred)


def test_vectors_without_variance_have_no_component(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found, _, shares = whiten(table(spark, vectors))
        assert shares == [] and all(r["whitened"] == [] for r in found.collect())
        assert identity_error(found, 0) == 0.0
