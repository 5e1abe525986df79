"""A quality classifier for documents: logistic regression over hashed word n-grams.

A text is described by its words, its word pairs, the same of the words' shapes (which
carry over to words never seen), and how often its word pairs repeat. Weights are learned
with follow-the-regularised-leader updates, which keep rare features at zero; scoring is
a sparse dot product. The model is fitted on a bounded sample of the labelled documents
and scores every document whole.

Defined cases: a null or empty text is scored by the bias alone, like any text without
words; repeated rows get the same score; without labelled rows every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from keyflow.llm.common import documents
from keyflow.session import ship_package

BITS = 20
_MASK = np.uint64((1 << BITS) - 1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Capitals become A, digits 0, small and non-ASCII letters a; other signs stay.
_SHAPE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b > 127 else b for b in range(256))
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class WordCodes(dict):
    """Hash of each word and of its shape, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = _RUNS.sub(rb"\1", word.translate(_SHAPE))
        code = self[word] = crc32(word.lower()) << 32 | crc32(shape)
        return code


def _counted(group: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of one group, their values with unit length, and their counts."""
    mixed = (codes + np.uint64(group)) * _PAIR
    features, counts = np.unique((mixed >> np.uint64(40)) & _MASK, return_counts=True)
    return features, counts / max(np.sqrt((counts.astype(float) ** 2).sum()), 1.0), counts


def features(text: bytes | None, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features."""
    listed = np.array([codes[w] for w in (text or b"").split()], np.uint64)
    if not len(listed):
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    word, shape = listed >> np.uint64(32), listed & np.uint64(0xFFFFFFFF)
    groups = [_counted(1, word), _counted(2, shape), _counted(3, shape[:-1] * np.uint64(31) + shape[1:])]
    pairs = _counted(4, word[:-1] * np.uint64(1_000_003) + word[1:])
    often = np.minimum(np.log2(np.maximum(pairs[2], 1)).astype(np.uint64), 6)
    weight = np.bincount(often.astype(int), pairs[2]) / max(len(listed) - 1, 1)
    repeats = (np.arange(len(weight)).astype(np.uint64) + np.uint64(77)) & _MASK
    groups += [pairs, (repeats, weight, None)]
    return np.concatenate([g[0] for g in groups]).astype(np.uint32), np.concatenate([g[1] for g in groups]).astype(np.float32)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 5, rate: float = 0.5, l1: float = 0.01, l2: float = 0.02) -> np.ndarray:
    """Weights of the hashed features, and the bias last, by follow-the-regularised-leader updates.

    Both labels weigh the same in all, however rare one is.
    """
    of_label = np.maximum(np.bincount([label for *_, label in rows], minlength=2), 1)
    matter = len(rows) / (2 * of_label)
    size = (1 << BITS) + 1
    lead, squares = np.zeros(size), np.zeros(size)

    def weights(at):
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((0.1 + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for index, value, label in rows:
            at, x = np.append(index, size - 1), np.append(value, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * matter[label] * x
            grown = squares[at] + slope**2
            np.add.at(lead, at, slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w)
            squares[at] = grown
    return weights(np.arange(size)).astype(np.float32)


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int) -> DataFrame:
    """Text and label of at most ``max_rows`` usable labelled documents, drawn by a hash of the id."""
    drawn = labels.where(usable & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")


def train(sample: DataFrame) -> np.ndarray:
    """Weights fitted to the ``text`` and ``label`` of a bounded sample; features are made by the executors."""
    ship_package()

    def described(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for part in parts:
            made = [features(t, codes) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "at": [i.tobytes() for i, _ in made], "value": [v.tobytes() for _, v in made], "label": part["label"]})

    given = sample.select("doc_id", F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
    rows = given.mapInPandas(described, "doc_id long, at binary, value binary, label int").orderBy(F.xxhash64("doc_id", "at")).collect()
    return fit([(np.frombuffer(r["at"], np.uint32), np.frombuffer(r["value"], np.float32), r["label"]) for r in rows])


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for a text column."""
    ship_package()

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for part in parts:
            made = (features(t, codes) for t in part)
            sums = np.array([weights[i] @ v for i, v in made], float) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return scored(text.cast("binary"))


def document_quality_scores(spark, tables_dir: str, max_rows: int = 8000) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train(training_sample(docs, labels, ~held_out, max_rows))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
