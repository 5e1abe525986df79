"""Toxic spans and documents, by a linear-chain conditional random field over words.

Labels exist for documents, not for words. Words to learn from are labelled first: a word
or word beginning that stands almost only in toxic documents, in more different contexts
than chance allows, marks its occurrences there as toxic; contexts are counted once, so
copies of a text add nothing. The random field learns to tag such words from their
spelling and their neighbours. Forward-backward marginals then give every word of every
document a probability, the document a score, and the offending words their offsets.

Defined cases: a null or empty text scores 0 and has no spans; repeated rows get the same
score; without toxic labels every score is 0. The whole text is tagged, in chains of 64 words
that overlap, so every word is judged with at least eight neighbours on each side. Offsets
count code points.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from keyflow.llm.common import documents
from keyflow.llm.quality_classifier import training_sample
from keyflow.session import ship_package

BITS, CHAIN, MARGIN = 20, 64, 8
_EDGE = ".,;:!?\"'()[]*#%&$"


def spellings(word: str) -> list[str]:
    """The word and its beginnings of four, five and six letters, each marked by its length."""
    core = word.lower().strip(_EDGE)
    return ["=" + core] + [f"{n}{core[:n]}" for n in (4, 5, 6) if len(core) > n]


def telling_spellings(texts: list[tuple[list[str], int]], purity: float = 0.95) -> set[str]:
    """Spellings found in toxic documents beyond chance, by the log-likelihood ratio of their contexts.

    The ratio needed grows with the number of spellings tried.
    """
    seen, total = [defaultdict(set), defaultdict(set)], [1, 1]
    for words, label in texts:
        total[label] += len(words)
        for before, word in zip(["", *words], words):
            for spelling in spellings(word):
                seen[label][spelling].add(before)
    share, evidence, found = total[1] / sum(total), log(len(seen[1]) + 1), set()
    for spelling, contexts in seen[1].items():
        bad, good = len(contexts), len(seen[0].get(spelling, ()))
        part = bad / (bad + good)
        if part >= purity:
            ratio = bad * log(part / share) + (good * log((1 - part) / (1 - share)) if good else 0)
            if ratio > evidence:
                found.add(spelling)
    return found


def chains(scores: np.ndarray, margin: int = 0) -> np.ndarray:
    """Word scores as rows of ``CHAIN`` words, filled up with harmless ones.

    The first and last ``margin`` words of a row also stand inside the rows around it.
    """
    step = CHAIN - 2 * margin
    rows = -(-len(scores) // step)
    filled = np.full(rows * step + 2 * margin, -30.0)
    filled[margin : margin + len(scores)] = scores
    return np.lib.stride_tricks.sliding_window_view(filled, CHAIN)[::step] if rows else np.empty((0, CHAIN))


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word of each chain is toxic, and the expected moves between the two tags.

    ``scores`` holds each word's log weight for the toxic tag, ``moves`` the log weights
    of going from one tag to the next.
    """
    n, length = scores.shape
    step, weight = np.exp(moves), np.ones((length, n, 2))
    weight[:, :, 1] = np.exp(np.clip(scores, -30, 30)).T
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    state = np.ones((n, 2)) @ step / 2
    for t in range(length):
        state = (state if t == 0 else state @ step) * weight[t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[t] = state
    for t in range(length - 2, -1, -1):
        back[t] = (back[t + 1] * weight[t + 1]) @ step.T
        back[t] /= back[t].sum(axis=1, keepdims=True)
    both = ahead * back
    pairs = ahead[:-1, :, :, None] * step * (weight[1:] * back[1:])[:, :, None, :]
    expected = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1)) if length > 1 else np.zeros((2, 2))
    return (both[:, :, 1] / both.sum(axis=2)).T, expected


def hashed(word: str) -> list[int]:
    """Places of a word's weights: one for all words, its spellings, and one for each it is too short for."""
    places = [0] + [crc32(s.encode()) % ((1 << BITS) - 2) + 2 for s in spellings(word)]
    return places + [1] * (5 - len(places))


def fit(texts: list[tuple[list[str], int]], steps: int = 40, rate: float = 1.0) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of the hashed spellings and of the moves between tags, by gradient steps on the likelihood."""
    telling = telling_spellings(texts)
    if not telling:
        return None
    places: dict[str, int] = {}
    listed = [[places.setdefault(w, len(places)) for w in words] for words, _ in texts if words]
    table = np.array([hashed(w) for w in places])
    marks = np.array([any(s in telling for s in spellings(w)) for w in places], float)
    ids = np.concatenate([chains(np.array(row, float)) for row in listed]).astype(int)
    real = ids >= 0
    tags = np.where(real, marks[ids], 0.0)
    known = np.array([[np.sum((tags[:, :-1] == a) & (tags[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)], float)
    weights, moves = np.zeros(1 << BITS), np.zeros((2, 2))
    seen_w, seen_m = np.full(1 << BITS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        scores = np.where(real, weights[table].sum(axis=1)[ids], -30.0)
        found, expected = marginals(scores, moves)
        miss = np.bincount(ids[real], (tags - found)[real], len(places))
        slope = np.bincount(table.ravel(), np.repeat(miss, 5), 1 << BITS) / len(ids) - 1e-6 * weights
        slope_m = (known - expected) / len(ids)
        seen_w += slope**2
        seen_m += slope_m**2
        weights += rate * slope / np.sqrt(seen_w)
        moves += 0.3 * rate * slope_m / np.sqrt(seen_m)
    return weights.astype(np.float32), moves


class WordScores(dict):
    """Log weight of the toxic tag for each word, remembered up to a bounded number of words."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        score = self[word] = float(self.weights[hashed(word)].sum())
        return score


def tag(texts: list[str], known: WordScores, moves: np.ndarray) -> Iterator[np.ndarray]:
    """Probability of every word of every text, tagged in groups of bounded size."""
    group, size = [], 0
    for i, text in enumerate(texts):
        group.append(chains(np.array([known[w] for w in text.split()], float), MARGIN))
        size += len(group[-1])
        if size > 8192 or i == len(texts) - 1:
            found, _ = marginals(np.concatenate(group), moves)
            yield from (p.ravel() for p in np.split(found[:, MARGIN : CHAIN - MARGIN], np.cumsum([len(g) for g in group])[:-1]))
            group, size = [], 0


def summary(text: str, found: np.ndarray) -> tuple[float, list[dict[str, int]]]:
    """Probability that any word is toxic, leaving out those under one in ten, and the offsets of the likely ones."""
    score = 1 - float(np.prod(1 - found[found >= 0.1]))
    if not (found >= 0.5).any():
        return score, []
    places = [m.span() for m in re.finditer(r"\S+", text)]
    return score, [{"start": places[i][0], "end": places[i][1]} for i in np.nonzero(found >= 0.5)[0]]


def toxicity(text: Column, model: tuple[np.ndarray, np.ndarray] | None) -> Column:
    """``score`` and offending ``spans`` of a text column."""
    ship_package()
    kind = "score double, spans array<struct<start:int,end:int>>"
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    @F.pandas_udf(kind)
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model[0])
        for part in parts:
            texts = [t or "" for t in part]
            made = [summary(t, p) for t, p in zip(texts, tag(texts, known, model[1]))]
            yield pd.DataFrame({"score": [s for s, _ in made], "spans": [s for _, s in made]})

    return scored(text)


def document_toxicity(spark, tables_dir: str, max_rows: int = 3000, max_chars: int = 20_000) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training.

    The random field is fitted to at most ``max_rows`` labelled documents, leaving out
    those over ``max_chars``, so the sample has a bounded size.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    sample = training_sample(docs, labels, ~held_out, max_rows).where(F.length("text") <= max_chars)
    model = fit([(r["text"].split(), int(r["label"])) for r in sample.orderBy(F.xxhash64("doc_id"), "text").collect()])
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.spans")
