"""Documents as packed token ids, ready for training.

Texts are tokenized, and documents longer than a row are cut into full rows and a rest,
without losing a token. The pieces are packed by best fit, longest first: a segment tree
over the free capacities finds the fullest row that still has room. Every row comes with
the cumulative lengths of its segments and with positions that start anew in each.

Each task packs its documents in batches of bounded size, so nothing is shuffled and a
lost task is simply packed again.

Defined cases: null and empty texts are documents of just the end mark; repeated rows are
packed each; a null id stays null in ``doc_ids``; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.common import documents
from keyflow.session import ship_package

#: How the vocabulary's texts are split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW = "ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, offsets array<long>"


class Capacities:
    """Open rows by free capacity; a segment tree finds the smallest capacity that suffices."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = np.zeros(2 * self.leaves, np.int64).tolist()
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest row with room for ``size``; returns its capacity and number."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.rows[capacity].pop()


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers by best fit, longest piece first; no piece is longer than ``length``."""
    rows: list[list[int]] = []
    free = Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[piece])
        if found is None:
            found = length, len(rows)
            rows.append([])
        rows[found[1]].append(piece)
        free.add(found[0] - sizes[piece], found[1])
    return rows


def _packed(ids: list[np.ndarray], names: list, length: int, fill: int) -> pa.RecordBatch:
    pieces = [(doc, at, tokens[at : at + length]) for doc, tokens in enumerate(ids) for at in range(0, len(tokens), length)]
    columns: list[list] = [[], [], [], [], []]
    for row in pack([len(p[2]) for p in pieces], length):
        listed = [pieces[i] for i in row]
        ends = np.cumsum([0] + [len(p[2]) for p in listed])
        matrix = np.full(length, fill, np.uint16)
        matrix[: ends[-1]] = np.concatenate([p[2] for p in listed])
        places = np.concatenate([np.arange(n, dtype=np.uint16) for n in [*np.diff(ends), length - ends[-1]]])
        for column, value in zip(columns, (matrix.tobytes(), places.tobytes(), ends, [names[p[0]] for p in listed], [p[1] for p in listed])):
            column.append(value)
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(arrays, ["ids", "positions", "cu_seqlens", "doc_ids", "offsets"])


def pack_documents(docs: DataFrame, ranks: str, length: int = 2048, end: int = 50256, batch_tokens: int = 2_000_000) -> DataFrame:
    """One row per packed sequence of ``length`` ids.

    ``ranks`` is the path of a vocabulary of byte sequences and their ranks, readable on
    every executor. ``ids`` and ``positions`` are little-endian 16-bit numbers; the
    segments end at ``cu_seqlens``, and segment i starts at token ``offsets[i]`` of
    document ``doc_ids[i]``. Every document ends with ``end``, which also fills up rows.
    """
    if length > 1 << 16 or end >= 1 << 16:
        raise ValueError("rows and ids must fit into 16 bits")
    ship_package()

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(ranks, "rb") as file:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        ids, names, size = [], [], 0
        for part in parts:
            for name, text in zip(part.column(0), part.column(1)):
                ids.append(np.array([*encode(text.as_py() or ""), end], np.uint16))
                names.append(name.as_py())
                size += len(ids[-1])
                if size >= batch_tokens:
                    yield _packed(ids, names, length, end)
                    ids, names, size = [], [], 0
        if ids:
            yield _packed(ids, names, length, end)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, ROW)


def packed_documents(spark, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """All documents as packed token ids; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    return pack_documents(documents(spark, tables_dir), ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
