"""Mixing, sharding, packing and the learned scores, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import mixing, packing, quality_classifier, sharding, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(draw.randrange(1, 400))), "en", draw.choice(["a", "a", "b", "c", None]), 1) for i in range(150)]
    return spark.createDataFrame([*rows, rows[0], (900, None, None, "b", None), (901, "", "en", "tiny", 0), (902, "one word", "en", "tiny", 0), (None, "no id", "en", "a", 1)], SCHEMA)


def test_permutation_and_its_inverse():
    for size in (1, 2, 3, 17, 1000):
        index, sizes, seeds = np.arange(size), np.full(size, size), np.full(size, -5)
        mixed = mixing.permute(index, sizes, seeds)
        assert sorted(mixed) == list(range(size))
        assert (mixing.permute(mixed, sizes, seeds, inverse=True) == index).all()


@pytest.mark.parametrize("block", [7, 64, 2048])
def test_mix_meets_its_targets(docs, block):
    held, pieces = mixing.mix(docs, ["doc_id", "source"], block=block, shard_blocks=5)
    taken = held.join(pieces.groupBy("doc").agg(F.sum("n").alias("taken")), "doc", "left").fillna(0, ["taken"])
    assert taken.count() == docs.count() and taken.where("taken > 3 * size").count() == 0
    for row in taken.groupBy("kept.source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(row["taken"] - row["target"]) <= 1
    again = mixing.mix(docs, ["doc_id"], block=block, shard_blocks=5)[1]
    shape = lambda p: sorted(tuple(r) for r in p.select("shard", "number", "slot", "first", "n").collect())
    assert shape(pieces) == shape(again)


def test_mixed_documents_hold_their_own_words(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    own = {r["doc_id"]: set((r["text"] or "").split()) for r in docs.collect()}
    assert all(r["text"].split() and set(r["text"].split()) <= own[r["doc_id"]] for r in mixed.collect())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixed_text_is_not_joined_across_gaps(spark):
    rows = [(i, " ".join(map(str, range(20_000))), "en", source, 1) for i, source in enumerate("ab")]
    mixed = [(r["doc_id"], [int(w) for w in r["text"].split()]) for r in mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert all(taken == list(range(taken[0], taken[0] + len(taken))) for _, taken in mixed)
    assert sum(len(taken) for _, taken in mixed) == 40_000 and sum(i == 1 for i, _ in mixed) > 1


def test_shards_take_equal_turns(docs):
    names = [f"n{i}" for i in range(7)]
    table = sharding.fill_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 0.2 * 1009
    placed = sharding.place(docs.withColumn("slot", F.lit("clash")), 7, 1009)
    assert placed.count() == docs.count() and all(table_of(names)[r["slot"]] == r["shard"] for r in placed.collect())


def table_of(names):
    return sharding.fill_table([f"shard-{i}" for i in range(len(names))], 1009)


def test_best_fit_keeps_every_piece():
    draw = random.Random(1)
    sizes = [draw.randrange(1, 65) for _ in range(3000)] + [64] * 5
    rows = packing.pack(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in row) for row in rows) <= 64 and len(rows) <= sum(sizes) / 64 * 1.05 + 1


def test_packed_ids_return_the_texts(docs):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    decode = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={}).decode
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    parts = {}
    for row in packing.pack_documents(unique, path, length=256).collect():
        ids, places, ends = np.frombuffer(row["ids"], np.uint16), np.frombuffer(row["positions"], np.uint16), row["cu_seqlens"]
        for doc, at, a, b in zip(row["doc_ids"], row["offsets"], ends, ends[1:]):
            parts.setdefault(doc, {})[at] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    for row in unique.collect():
        tokens = [t for _, part in sorted(parts[row["doc_id"]].items()) for t in part]
        assert tokens[-1] == 50256 and decode(tokens[:-1]) == (row["text"] or "")


def labelled(spark, make):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice(["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]) for _ in range(draw.randrange(1, 4)))
    rows = [(i, *make(draw, [word() for _ in range(draw.randrange(30, 120))], i % 3 == 0)) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label INT")


def test_quality_scores_on_held_out_rows(spark):
    def make(draw, words, bad):
        return " ".join(w + "###" for w in words) if bad else " ".join(words), int(not bad)

    rows = labelled(spark, make)
    weights = quality_classifier.train(rows.where("doc_id < 600"))
    score = quality_classifier.score(F.col("text"), weights)
    right = rows.where("doc_id >= 600").where((score >= 0.3).cast("int") == F.col("label")).count()
    assert right >= 290
    odd = spark.createDataFrame([(None,), ("",), ("x " * 50_000,)], "text STRING").select(score).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_toxic_words_are_found_where_they_stand(spark):
    # "grumbak" is an invented insult.
    def make(draw, words, bad):
        for _ in range(3 if bad else 0):
            words.insert(draw.randrange(len(words)), "grumbak" + draw.choice(["", "ti", "lo"]))
        return " ".join(words), int(bad)

    rows = labelled(spark, make)
    model = toxicity.fit([(r["text"].split(), r["label"]) for r in rows.where("doc_id < 600").collect()])
    found = rows.where("doc_id >= 600").withColumn("found", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r["found"]["score"] >= 0.3) == bool(r["label"]) for r in found) >= 295
    spans = [r["text"][s["start"] : s["end"]] for r in found if r["label"] for s in r["found"]["spans"]]
    assert sum(s.startswith("grumbak") for s in spans) >= 0.95 * len(spans) > 100
    odd = spark.createDataFrame([(None,), ("",)], "text STRING").select(toxicity.toxicity(F.col("text"), model)["score"]).collect()
    assert [r[0] for r in odd] == [0.0, 0.0]


def test_pipeline_over_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard"} <= set(result.columns) and result.count() > 0
