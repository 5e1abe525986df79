"""Operators against plain versions of their rules, and odd input; all rows are made up for the test."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keyflow.llm import decontamination, mixing, packing, quality_classifier, quality_rules, sharding, simhash, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_table_is_filled_by_preference():
    """Each shard in turn takes the free slot that comes first in its own order."""
    from hashlib import blake2b

    names, size = [f"node{i}" for i in range(9)], 211
    orders = []
    for name in names:
        digest = int.from_bytes(blake2b(name.encode(), digest_size=16).digest())
        first, step = digest % size, (digest >> 64) % (size - 1) + 1
        orders.append([(first + i * step) % size for i in range(size)])
    assert all(sorted(order) == list(range(size)) for order in orders)
    owner = {}
    while len(owner) < size:
        for shard, order in enumerate(orders):
            slot = next((s for s in order if s not in owner), None)
            if slot is not None:
                owner[slot] = shard
    assert sharding.fill_table(names, size) == [owner[s] for s in range(size)]


def test_pieces_go_to_the_fullest_row_with_room():
    draw = random.Random(2)
    for length in (1, 7, 64, 100):
        sizes = [draw.randrange(1, length + 1) for _ in range(400)]
        free = []
        for size in sorted(sizes, reverse=True):
            fits = [room for room in free if room >= size]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else length) - size)
        rows = packing.pack(sizes, length)
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_targets_by_weight_within_three_times_the_size(spark):
    sizes = {"a": 3, "b": 900, "c": 40, "d": 1, "e": 300, None: 10}
    rows = [(i, "w " * n, "en", source, 1) for i, (source, n) in enumerate(sizes.items())]
    held, _ = mixing.mix(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source"], block=8, shard_blocks=4)
    weights, full = dict(zip(sizes, (5, 2, 1, 5, 2, 1))), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = Fraction(left, sum(w for s, w in weights.items() if s not in full))
        above = {s for s in sizes if s not in full and weights[s] * level > 3 * sizes[s]}
        if not above:
            break
        full |= above
    want = {s: float(3 * sizes[s] if s in full else weights[s] * level) for s in sizes}
    got = {r["source"]: r["target"] for r in held.select("kept.source", "target").collect()}
    assert full and got == {s: pytest.approx(t) for s, t in want.items()}


def test_columns_of_the_same_name_and_empty_tables(spark):
    """Stages return the columns they are given, with their values, whatever their names."""
    draw = random.Random(6)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(90))
    extra = ["size", "doc", "host", "kept", "number", "key", "pos", "row", "text_key", "root"]
    plain = spark.createDataFrame([(i, prose(), "en", f"source{i % 2}", 600) for i in range(12)], SCHEMA)
    docs = plain.withColumns({name: F.concat(F.lit(f"{name}-"), "doc_id") for name in extra})
    benchmark = spark.createDataFrame([(1, "words that stand in no document at all")], "item_id BIGINT, text STRING")
    stages = [
        quality_rules.keep_good_documents, simhash.keep_one_per_group, mixing.mix_documents,
        lambda table: decontamination.drop_contaminated(table, benchmark),
    ]
    for stage in stages:
        found = stage(docs)
        assert found.columns == docs.columns
        rows = found.collect()
        assert len({r["doc_id"] for r in rows}) == 12 or stage is mixing.mix_documents and rows
        assert all(r[name] == f"{name}-{r['doc_id']}" for r in rows for name in extra)
        empty = stage(docs.limit(0))
        assert empty.columns == docs.columns and empty.count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 12


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id BIGINT, text STRING")
    weights = quality_classifier.train(spark.createDataFrame([], "doc_id BIGINT, text STRING, label INT"))
    assert all(0 <= r[0] <= 1 for r in docs.select(quality_classifier.score(F.col("text"), weights)).collect())
    assert [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), toxicity.fit([]))["score"]).collect()] == [0.0, 0.0]
