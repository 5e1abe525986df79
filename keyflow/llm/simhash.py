"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. To link
fingerprints that differ in at most ``max_bits`` bits, each is cut into so few segments
that, for any such pair, one segment differs by at most one bit. Every segment is indexed
once per bit position with that bit blanked out, an equality join on the blanked segments
proposes pairs, and the whole distance verifies them.

Near copies crowd into the same index buckets. A fingerprint in a bucket of more than
``max_bucket`` others is linked another exact way instead: it is listed under every value
within half the distance, and all fingerprints under one value are near each other, so
they are linked to the lowest of them without forming pairs.

Defined cases: texts that are null, empty or white space have fingerprint zero and link
like any other; texts shorter than a shingle are hashed whole; repeated rows and ties
fall into one group; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from keyflow.llm.common import documents, text_key
from keyflow.llm.components import components
from keyflow.session import distilled, ship_package, stored


def simhash(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit integer; only A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column."""
    ship_package()

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def _blanked_segments(max_bits: int) -> list[tuple[int, int]]:
    """(bits of the segment, bits left after blanking one) as masks, for every segment and position."""
    parts = max_bits // 2 + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    segments = [((1 << b) - (1 << a), range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [(mask, mask & ~(1 << bit)) for mask, bits in segments for bit in bits]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_bits: int, max_bucket: int = 16) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most ``max_bits`` apart."""
    index = F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(left))))
        for i, (_, left) in enumerate(_blanked_segments(max_bits))
    ])
    entries = prints.select("fp", F.explode(index).alias("bucket"))
    in_bucket = F.count("*").over(Window.partitionBy("bucket"))
    shared = stored(entries.withColumn("size", in_bucket).where("size > 1"), "simhash-buckets")

    few = shared.where(F.col("size") <= max_bucket)
    pairs = few.select("bucket", F.col("fp").alias("a")).join(few.select("bucket", F.col("fp").alias("b")), "bucket")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = pairs.where((F.col("a") < F.col("b")) & near).select("a", "b")

    reach = (max_bits + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    crowded = shared.where(F.col("size") > max_bucket).select("fp").distinct()
    listed = crowded.select("fp", F.explode(F.array(*[F.lit(_signed(flip)) for flip in flips])).alias("flip"))
    # For an odd distance only the nearer half may be the centre, so that every link stays within it.
    central = F.when(F.bit_count("flip") <= max_bits // 2, F.col("fp"))
    centre = F.min(central).over(Window.partitionBy("value"))
    stars = listed.select("fp", "flip", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).select(
        F.col("fp").alias("a"), centre.alias("b")
    )
    return pairs.unionAll(stars.where("a != b")).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_key``, fingerprint ``fp``, its group (``root``) and the group's lowest ``component_id``."""
    hashed = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint(F.col("text"), shingle).alias("fp")),
        "simhash-prints",
    )
    prints = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = components(near_links(prints, max_bits)).withColumnRenamed("node", "fp")
    placed = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(placed.select("fp", "root").join(lowest, "root"), "fp")


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(documents(spark, tables_dir))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(id, key)`` of the document with the lowest id in every group; a null id is given as zero."""
    grouped = group_near_duplicates(docs, shingle, max_bits)
    lowest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = grouped.where(lowest).groupBy("root").agg(F.first("doc_id").alias("id"), F.min("text_key").alias("key"))
    return first.select(F.coalesce("id", F.lit(0)).alias("id"), "key")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of every group, the one with the lowest id, with its columns as they came."""
    first = distilled(lambda: first_of_groups(docs, shingle, max_bits), "simhash-first")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"))
    rows = rows.select("doc", F.coalesce("doc.doc_id", F.lit(0)).alias("id"), text_key(F.col("doc.text")).alias("key"))
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy("id"))
    return rows.join(first, ["id", "key"], "left_semi").withColumn("copy", copy).where("copy = 1").select("doc.*")
