"""Fingerprints estimate the likeness of shingle sets; edited texts follow the order of ids."""

import random

import pytest
from pyspark.sql import functions as F

from keyflow.llm.fingerprints import as_text, compare_with_next, in_ranges, likeness, with_fingerprint

SCHEMA = "doc_id LONG, text STRING, key STRING, following STRING"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (6, 9, 40, 80, 200, 800, 30_000)]
    half = made[4].split()
    return [*made, " ".join(half[:100] + made[5].split()[:100]), " ".join(half[20:]), None, "", " \n ", "one", "one two", "é" * 50_000, made[3]]


def test_likeness_is_close_to_the_jaccard_index(spark, texts):
    docs = with_fingerprint(spark.createDataFrame(enumerate(texts), "n INT, text STRING"), "text", "print")
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.n <= b.n")).select("a.n", "b.n", likeness(F.col("a.print"), F.col("b.print")), F.col("a.print") == F.col("b.print"))
    for a, b, near, same in pairs.collect():
        want = jaccard(texts[a], texts[b])
        assert abs(near - want) < 0.15, (a, b)
        if want == 1:
            assert same and near == 1
    assert {len(r[0]) for r in docs.select(as_text(F.col("print"))).collect()} == {256}


def test_every_document_meets_the_next_one(spark):
    ids = [*range(100, 160), *[2**i for i in range(10, 40)], -5]
    docs = spark.createDataFrame([(i, f"text {i}", "x", "y") for i in ids], SCHEMA).repartition(7)
    rows, in_order = in_ranges(docs, n_ranges=9, least=5)
    met = {r[0]: r[1] for r in rows.select("doc_id", F.lead("text").over(in_order), "is_next").where("NOT is_next").collect()}
    ids.sort()
    assert met == {a: f"text {b}" for a, b in zip(ids, [*ids[1:], ids[0]])}


def test_edited_texts(spark, texts):
    found = {r["doc_id"]: r for r in compare_with_next(spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        n_new = len(text) // 4
        edited = text[: len(text) - n_new] + after[:n_new]
        row = found[i * 3]
        assert (row["n_chars"], row["edited"]) == (len(text), edited)
        assert abs(row["near_edited"] - jaccard(text, edited)) < 0.15 and abs(row["near_next"] - jaccard(text, after)) < 0.15


def test_odd_tables(spark):
    assert compare_with_next(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = compare_with_next(spark.createDataFrame([(None, "a b c d e f", None, None)], SCHEMA)).first()
    assert alone["near_next"] == 1.0
    repeated = compare_with_next(spark.createDataFrame([(1, "a b", None, None)] * 3 + [(None, None, None, None)] * 2, SCHEMA)).collect()
    assert len(repeated) == 5
