"""Document fingerprints by one-permutation MinHash, packed to a few bits per bin.

Every run of five words is hashed once. The high bits of the hash choose one of the bins,
and each bin keeps its lowest hash. An empty bin borrows from another one, found by
hashing the bin's own number again and again until a filled bin is hit (optimal
densification), so two texts borrow alike wherever their shingles agree. Of every bin only
the low-order bits are stored. Two fingerprints agree in a bin with the probability of the
likeness (Jaccard) of their shingle sets, or by chance; :func:`likeness` takes out the chance.

Defined cases: a null text counts as empty; texts without words are like each other and like
no other text; texts of fewer than five words are one shingle; equal texts have equal
fingerprints; texts of any length are read whole; repeated rows are fingerprinted each; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from keyflow.llm.common import documents, text_key, words
from keyflow.operators.ordered import BUCKET, with_order_buckets

#: Bins of a fingerprint, and the low-order bits kept of each; 16 bins fill a long.
BINS, BITS = 256, 4
#: The bits of a hash that are compared inside a bin; all of them set marks an empty bin.
_INSIDE = (1 << 56) - 1
_SHINGLE = 5
#: Hashed tries of an empty bin before all filled bins are compared.
_TRIES = 12


def _borrowed(i: Column) -> Column:
    """What the empty bin ``i`` stores, from the filled bin that comes first in its own sequence of all bins.

    The hash is mixed with ``i``: otherwise two short texts, which fill few bins, would agree
    in all the bins that borrow from them or in none.
    """
    half = (1 << 32) - 1
    tries = [F.get("_kf_bins", F.xxhash64(i, F.lit(n)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for n in range(_TRIES)]
    # The rest of the sequence: the filled bin whose number hashes lowest. Half of its own hash rides along.
    lowest = F.array_min(F.transform(
        "_kf_filled",
        lambda hash_: F.xxhash64(i, F.shiftright(hash_, 56)).bitwiseAND(F.lit(~half)).bitwiseOR(hash_.bitwiseAND(F.lit(half))),
    ))
    return F.xxhash64(F.coalesce(*tries, lowest).bitwiseAND(F.lit(half)), i)


def _packed() -> Column:
    """The low-order bits of all bins in longs."""
    per_long = 64 // BITS

    def part(first: Column) -> Column:
        bins = F.transform(F.slice("_kf_bins", first + 1, F.lit(per_long)), lambda hash_, i: F.coalesce(hash_, _borrowed(first + i)))
        low = F.lit((1 << BITS) - 1)
        return F.aggregate(bins, F.lit(0).cast("long"), lambda sum_, bin_: F.shiftleft(sum_, BITS).bitwiseOR(bin_.bitwiseAND(low)))

    return F.transform(F.array(*[F.lit(i) for i in range(0, BINS, per_long)]), part)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the packed fingerprint of the column ``text``, as an array of longs."""
    kept = [F.col(f"`{c}`") for c in docs.columns]
    hashed = docs.select(*kept, F.transform(words(F.col(text)), lambda word: F.xxhash64(word)).alias("_kf_words"))
    runs = F.transform(
        F.slice("_kf_words", 1, F.greatest(F.size("_kf_words") - _SHINGLE + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("_kf_words", i + n) for n in range(1, _SHINGLE)]),
    )
    shingles = F.when(F.size("_kf_words") < _SHINGLE, F.array(F.xxhash64("_kf_words"))).otherwise(runs)
    # An empty mark per bin takes part in the sort, so every bin has a lowest entry, in the order of bins.
    marks = F.array(*[F.lit((i << 56) | _INSIDE) for i in range(-BINS // 2, BINS // 2)])
    ordered = hashed.select(*kept, F.sort_array(F.concat(shingles, marks)).alias("_kf_hashes"))
    first = F.filter(
        "_kf_hashes",
        lambda hash_, i: (i == 0) | (F.shiftright(hash_, 56) != F.shiftright(F.get("_kf_hashes", i - 1), 56)),
    )
    filled = F.transform(first, lambda hash_: F.when(hash_.bitwiseAND(F.lit(_INSIDE)) != _INSIDE, hash_))
    binned = ordered.select(*kept, filled.alias("_kf_bins"))
    binned = binned.select(*kept, "_kf_bins", F.filter("_kf_bins", lambda hash_: hash_.isNotNull()).alias("_kf_filled"))
    return binned.select(*kept, _packed().alias(name))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard likeness, 0 to 1, of the shingles behind two packed fingerprints."""

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        either = bits
        for n in range(1, BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(bits, n))
        return F.bit_count(either.bitwiseAND(F.lit(sum(1 << n for n in range(0, 64, BITS)))))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda sum_, n: sum_ + n)
    chance = 2.0**-BITS
    return F.greatest((1 - differing / BINS - chance) / (1 - chance), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A packed fingerprint as lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def in_ranges(docs: DataFrame, n_ranges: int = 1024, least: int = 2048, most: int = 65536) -> tuple[DataFrame, Window]:
    """``(doc_id, text, is_next)`` in ranges of ``doc_id``, each followed by the first row of the next range.

    In the returned window every document therefore meets the one after it, and the last of all
    meets the first. The added rows have ``is_next`` set. Only ids are read to lay out the ranges.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    per_range = min(max(docs.count() // n_ranges, least), most)
    ranged = with_order_buckets(rows, "doc_id", rows_per_bucket=per_range)
    starts = ranged.groupBy(BUCKET).agg(F.min("doc_id").alias("id"), F.count_if(F.col("doc_id").isNull()).alias("n_null"))
    # Null ids come first; a range that holds any starts with them.
    starts = starts.withColumn("id", F.when(F.col("n_null") == 0, F.col("id")))
    around = Window.orderBy(BUCKET)
    last = F.max(BUCKET).over(Window.partitionBy())
    before = starts.select("id", F.coalesce(F.lag(BUCKET).over(around), last).alias("before"))
    firsts = rows.join(F.broadcast(before), rows["doc_id"].eqNullSafe(before["id"])).select("doc_id", "text", F.col("before").alias(BUCKET))
    both = ranged.withColumn("is_next", F.lit(False)).unionByName(firsts.withColumn("is_next", F.lit(True)))
    keyed = both.withColumn("key", text_key(F.col("text")))
    return keyed, Window.partitionBy(BUCKET).orderBy("is_next", F.asc_nulls_first("doc_id"), "key")


def compare_with_next(docs: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they and the next text are.

    The edited form has the last ``1 / share`` of its characters replaced by the first characters of
    the next document by ``doc_id``. Columns: ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    rows, in_order = in_ranges(docs)
    n_new = F.floor(F.col("n_chars") / share).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - n_new)
    following = F.lead("text").over(in_order)
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("following", following)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.coalesce("following", F.lit("")), F.lit(1), n_new))).drop("following")
    rows = with_fingerprint(with_fingerprint(rows, "text", "fingerprint").drop("text"), "edited", "edited_fingerprint")
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(in_order)).where("NOT is_next")
    return rows.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited form of it and with the next document."""
    return compare_with_next(documents(spark, tables_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )
