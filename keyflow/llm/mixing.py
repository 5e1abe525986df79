"""Mix the words of several sources to target weights, in fixed-length blocks.

The documents of a source, laid end to end, are cut into blocks of equal length. Each
source gets as many slots as its target asks for, dealt to the output shards by a
multinomial draw. Slots are mapped to blocks through a pseudorandom permutation per
source and pass, so no block repeats before all others were used, and the blocks are
joined by index. The last slot of a source is cut to meet the target to the word.

Defined cases: null texts and texts without words are never taken; the null source comes
last; repeated rows lie side by side in the stream and are taken each on their own; an
empty table gives an empty mix. Reruns over the same rows give the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from keyflow.llm.common import broadcast_if_small, documents, text_key, words
from keyflow.session import distilled, ship_package, stored

_FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]
_TURN_KEYS = [np.uint64(0x1F83D9AB), np.uint64(0x5BE0CD19), np.uint64(0x3C6EF372), np.uint64(0xA54FF53A)]


def _scramble(values: np.ndarray) -> np.ndarray:
    for shift, factor in zip((30, 27, 31), _FACTORS):
        values = (values ^ (values >> np.uint64(shift))) * factor
    return values ^ (values >> np.uint64(32))


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Map ``index`` in ``0..size-1`` to its place in the pseudorandom permutation ``seed`` of that size.

    A four-round Feistel network permutes the next power of four; values that leave the
    range are sent through it again until they are back in it.
    """
    out, size, seed = index.astype(np.uint64), size.astype(np.uint64), seed.astype(np.int64).view(np.uint64)
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2), 1).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    open_ = np.ones(len(out), bool)
    while open_.any():
        left, right = out[open_] >> half[open_], out[open_] & low[open_]
        for turn in reversed(range(4)) if inverse else range(4):
            if inverse:
                left, right = right ^ (_scramble(left + seed[open_] + _TURN_KEYS[turn]) & low[open_]), left
            else:
                left, right = right, left ^ (_scramble(right + seed[open_] + _TURN_KEYS[turn]) & low[open_])
        out[open_] = (left << half[open_]) | right
        open_ = out >= size
    return out.astype(np.int64)


def set_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of all sizes by weight,
    none above ``max_repeats`` times its source; the excess is shared out again by weight."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most, level, n_full = max_repeats * F.col("source_size"), 0.0, -1
    while True:
        full = most <= F.col("weight") * level
        taken, weight, n = sources.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == n_full or not weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * level).cast("double"))
        n_full, level = n, (total - taken) / weight


def by_turns(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.array(*[F.lit(w) for w in weights])
    return sources.withColumn("number", place).withColumn("weight", F.get(turn, F.col("number") % len(weights)))


def lay_out(sized: DataFrame, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add ``start``, each document's place in its source's stream of words.

    The running sum is taken within hashed buckets and over the bucket totals, so that a
    source with most of the rows is summed by many tasks.
    """
    n_buckets = sized.count() // rows_per_bucket + 1
    bucketed = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "key"), F.lit(n_buckets)))
    totals = bucketed.groupBy("number", "bucket").agg(F.sum("size").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy("number").orderBy("bucket")) - F.col("sum")
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id", "key", "doc").rowsBetween(Window.unboundedPreceding, 0)
    placed = bucketed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    joined = placed.join(totals.select("number", "bucket", upto.alias("upto")), ["number", "bucket"])
    return joined.withColumn("start", F.col("upto") + F.col("inside")).drop("bucket", "inside", "upto")


def deal_slots(sources: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``slot``, source ``number``, ``pass``, the
    block's index ``at`` in the source's stream and the words to ``take`` from its start."""
    ship_package()

    @F.pandas_udf("long")
    def block_at(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    @F.pandas_udf("long")
    def place_of(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy(), inverse=True))

    @F.pandas_udf("array<long>")
    def draw(slots: pd.Series, shards: pd.Series, key: pd.Series) -> pd.Series:
        draws = zip(slots, shards, key)
        return pd.Series([np.random.default_rng(k % (1 << 63)).multinomial(n, np.full(m, 1 / m)) for n, m, k in draws])

    def key_of(turn: str):
        return F.xxhash64(F.lit(seed), F.col("number"), F.col(turn).cast("long"))

    used = sources.withColumn("words", F.round("target").cast("long")).where("source_size > 0 AND words > 0")
    n_shards = (used.agg(F.sum("words")).first()[0] or 0) // (block * shard_blocks) + 1
    used = used.withColumn("blocks", F.ceil(F.col("source_size") / block))
    used = used.withColumn("short", F.col("source_size") - (F.col("blocks") - 1) * block)
    used = used.withColumn("passes", F.floor(F.col("words") / F.col("source_size")))
    used = used.withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
    used = used.withColumn("short_at", place_of(F.col("blocks") - 1, F.col("blocks"), key_of("passes")))
    # The blocks that hold the rest; one more if the short last block is among them and leaves a gap.
    more = F.ceil(F.col("rest") / block)
    gap = (F.col("short_at") < more) & ((more - 1) * block + F.col("short") < F.col("rest"))
    used = used.withColumn("slots", F.col("passes") * F.col("blocks") + more + gap.cast("long"))
    used = used.withColumn("drawn", draw("slots", F.lit(n_shards), F.xxhash64(F.lit(seed), "number")))

    runs = used.select("*", F.posexplode("drawn").alias("shard", "n")).where("n > 0").drop("drawn")
    runs = runs.withColumn("end", F.sum("n").over(Window.partitionBy("number").orderBy("shard")))
    dealt = runs.withColumn("slot", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)))
    dealt = dealt.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("turn", F.col("slot") % F.col("blocks"))
    dealt = dealt.withColumn("at", block_at("turn", "blocks", key_of("pass")))
    length = F.when(F.col("at") == F.col("blocks") - 1, F.col("short")).otherwise(block)
    before = F.col("turn") * block - F.when(F.col("turn") > F.col("short_at"), block - F.col("short")).otherwise(0)
    rest = F.greatest(F.least(F.col("rest") - before, length), F.lit(0))
    take = F.when(F.col("pass") < F.col("passes"), length).otherwise(rest)
    return dealt.select("shard", "slot", "number", "pass", "at", take.alias("take"))


def mix(
    docs: DataFrame, keep: list[str | Column], weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
    block: int = 2048, shard_blocks: int = 4096, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The documents ``(doc, kept, size, source_size, target)`` and the pieces of the mix.

    A piece ``(doc, shard, number, slot, pass, first, n)`` is ``n`` words of a document from
    word ``first`` on, in one slot of an output shard. ``doc`` numbers the rows of ``docs``.
    """
    sized = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.struct(*keep).alias("kept"), "doc_id", "source",
        text_key(F.col("text")).alias("key"), F.size(words(F.col("text"))).cast("long").alias("size"),
    )
    sized = stored(sized, "mix-sizes")
    sources = by_turns(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = stored(set_targets(stored(sources, "mix-sources"), max_repeats), "mix-targets")
    named = sources.select(F.col("source").alias("of"), "number", "source_size", "target")
    same = F.col("source").eqNullSafe(F.col("of"))
    sized = sized.join(broadcast_if_small(named), same).drop("of")

    laid = lay_out(sized.where("size > 0").select("doc", "doc_id", "key", "number", "size"))
    last = F.col("start") + F.col("size") - 1
    cut = laid.withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last / block))))
    cut = cut.withColumn("first", F.greatest(F.col("at") * block - F.col("start"), F.lit(0)))
    cut = cut.withColumn("offset", F.greatest(F.col("start") - F.col("at") * block, F.lit(0)))
    pieces = cut.join(deal_slots(sources, block, shard_blocks, seed), ["number", "at"])
    n = F.least(F.col("size") - F.col("first"), F.col("take") - F.col("offset"))
    pieces = pieces.select("doc", "shard", "number", "slot", "pass", "first", n.alias("n")).where("n > 0")
    return sized.select("doc", "kept", "size", "source_size", "target"), stored(pieces, "mix-pieces")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs, pieces = mix(documents(spark, tables_dir), ["doc_id"])
    taken = pieces.groupBy("doc").agg(F.sum("n").alias("taken"))
    return docs.join(taken, "doc", "left").select(
        "kept.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def taken_runs(docs: DataFrame, row: Column) -> DataFrame:
    """The unbroken runs of words that the mix takes: ``(row, size, first, taken)``, one row for each pass."""
    held, pieces = mix(docs, [row.alias("row")])
    # The words left out before a piece are the same for all pieces of a run.
    upto = F.sum("n").over(Window.partitionBy("doc", "pass").orderBy("first")) - F.col("n")
    runs = pieces.withColumn("left_out", F.col("first") - upto).groupBy("doc", "pass", "left_out")
    runs = runs.agg(F.min("first").alias("first"), F.sum("n").alias("taken"))
    return held.join(runs, "doc").select("kept.row", "size", "first", "taken")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``: for each pass, a row for each unbroken run of
    words taken from a document.

    Its text is the whole text if all words are taken. Where a source's last pass takes only some of
    its blocks, documents at the borders of these blocks are cut, and one may give several rows.

    What to take is worked out without the texts, which are then joined once. Equal rows share
    one copy of their text there.
    """
    columns = [f"`{c}`" for c in docs.columns]
    row = F.struct(F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))
    runs = distilled(lambda: taken_runs(docs, row), "mix-runs")
    texts = docs.select(F.struct(*columns).alias("kept"), row.alias("row"))
    texts = texts.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))).where("copy = 1")
    rows = texts.join(runs, "row")
    some = F.slice(words(F.col("kept.text")), (F.col("first") + 1).cast("int"), F.col("taken").cast("int"))
    rows = rows.withColumn("mixed", F.when(F.col("taken") < F.col("size"), F.concat_ws(" ", some)).otherwise(F.col("kept.text")))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return rows.select(*[new.get(c, F.col(f"kept.`{c}`")).alias(c) for c in docs.columns])
