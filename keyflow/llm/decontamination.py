"""Benchmark passages in training documents, found through a positional inverted index.

The index lists where each benchmark term stands in each document. Passages are searched
the way a phrase query is: every window of a benchmark item is looked up by its rarest
terms first, whose lists are shifted by the terms' offsets in the item and intersected;
only the alignments that survive are held against the lists of all other terms. What is
left are exact phrases, and, with ``slop``, words near their place: they show passages in
which single words were changed, added or left out.

Defined cases: a null text has no words; items without words match nothing; repeated rows
are matched each on their own; items that share an id count once; items shorter than a
window are one window; empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from keyflow.llm.common import broadcast_if_small, documents, text_key
from keyflow.session import distilled, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII but digits and small letters.
_TERM_GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Stands after the last word of every document in the index; its position is the word count.
_END = " "


def terms(text: Column) -> Column:
    """Lower-cased words of digits, letters and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _TERM_GAP), "")


def item_terms(items: DataFrame, window: int) -> DataFrame:
    """One row per word of each item: ``item``, ``item_id``, ``at``, ``term``, and ``need``,
    the number of consecutive words that make a match."""
    listed = items.select(F.monotonically_increasing_id().alias("item"), "item_id", terms(F.col("text")).alias("terms"))
    listed = listed.withColumn("need", F.least(F.size("terms"), F.lit(window)))
    return stored(listed.select("item", "item_id", "need", F.posexplode("terms").alias("at", "term")), "benchmark-terms")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Stored postings ``(doc, doc_id, text_key, pos, code)`` of the terms of ``vocabulary (term, code)``.

    ``doc`` numbers the rows of ``docs``. The end mark has code -1.
    """
    end = vocabulary.sparkSession.range(1).select(F.lit(_END).alias("term"), F.lit(-1).cast("long").alias("code"))
    wanted = broadcast_if_small(stored(vocabulary.unionAll(end), "index-vocabulary"))
    listed = docs.select(
        F.monotonically_increasing_id().alias("doc"), "doc_id", text_key(F.col("text")).alias("text_key"),
        F.array_append(terms(F.col("text")), _END).alias("terms"),
    )
    tokens = listed.select("doc", "doc_id", "text_key", F.posexplode("terms").alias("pos", "term"))
    return stored(tokens.join(wanted, "term").select("doc", "doc_id", "text_key", "pos", "code"), "index")


def rarest_terms(items: DataFrame, index: DataFrame, depth: int) -> DataFrame:
    """The item positions that are among the ``depth`` rarest of any window they stand in."""
    counts = index.groupBy("code").agg(F.count("*").alias("n"))
    counted = items.join(counts, "code", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    starts = F.explode(F.sequence(F.greatest(F.col("at") - F.col("need") + 1, F.lit(0)), F.col("at")))
    ahead = Window.partitionBy("item")
    placed = counted.withColumn("last", F.max("at").over(ahead)).withColumn("start", starts)
    placed = placed.where(F.col("start") + F.col("need") - 1 <= F.col("last"))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("n", "at"))
    return placed.withColumn("rank", rank).where(F.col("rank") <= depth).select("item", "need", "at", "code").distinct()


def near_alignments(fit: DataFrame, items: DataFrame, rare: DataFrame, slop: int, share: float) -> DataFrame:
    """The alignments of ``fit`` that can have ``share`` of the item's words within ``slop`` of their place.

    Such an item lacks few words, so most of its rare terms are near as well.
    """
    sizes = items.groupBy("item").agg(F.count("*").alias("size"))
    least = F.greatest(F.count("*") - F.floor(F.first("size") * (1 - share) + 1e-9), F.lit(1)).alias("least")
    bounds = broadcast_if_small(stored(rare.join(sizes, "item").groupBy("item").agg(least), "near-bounds"))
    bounded = fit.join(bounds, "item")
    both = Window.partitionBy("doc", "item")
    bounded = bounded.withColumn("near", F.sum("n").over(both.orderBy("shift").rangeBetween(-slop, slop)))
    return bounded.where("near >= least").select("doc", "item", "shift")


def aligned_words(index: DataFrame, items: DataFrame, depth: int = 3, slop: int = 0, share: float = 0.8) -> DataFrame:
    """The words of documents that stand where an aligned item has them.

    Returns ``(doc, item, shift, at, pos, off)``: word ``at`` of the item stands at
    ``pos`` of the document, ``off`` words from its exact place ``shift + at``, at most
    ``slop``, and at most as many as the item may lack. Without ``slop`` an alignment is
    taken up if at least ``depth`` of the rarest terms fit it exactly, as they do for every
    window that matches; with it, if ``share`` of the item's words can be near their place.
    """
    rare = broadcast_if_small(stored(rarest_terms(items, index, depth), "rarest-terms"))
    lists = index.join(rare, "code").select("doc", "item", "need", (F.col("pos") - F.col("at")).alias("shift"))
    fit = lists.groupBy("doc", "item", "need", "shift").agg(F.count("*").alias("n"))
    if slop:
        aligned = near_alignments(fit, items, rare, slop, share)
    else:
        aligned = fit.where(F.col("n") >= F.least(F.col("need"), F.lit(depth))).drop("n", "need")
    aligned = stored(aligned, "alignments")

    found_in = broadcast_if_small(stored(aligned.select("doc").distinct(), "aligned-documents"))
    postings = index.join(found_in, "doc", "left_semi").select("doc", "pos", "code")
    most = F.least(F.lit(slop), F.floor(F.count("*").over(Window.partitionBy("item")) * (1 - share) + 1e-9)).cast("int")
    expected = aligned.join(broadcast_if_small(items.select("item", "at", "code", most.alias("most"))), "item")
    expected = expected.withColumn("off", F.explode(F.sequence(-F.col("most"), F.col("most"))) if slop else F.lit(0))
    expected = expected.withColumn("pos", F.col("shift") + F.col("at") + F.col("off"))
    return expected.join(postings, ["doc", "pos", "code"]).select("doc", "item", "shift", "at", "pos", "off")


def phrase_matches(words: DataFrame, items: DataFrame) -> DataFrame:
    """The words ``(doc, item_id, pos)`` inside ``need`` or more consecutive exact words of an item."""
    in_place = words.where("off = 0")
    alignment = ["doc", "item", "shift"]
    run = F.col("at") - F.row_number().over(Window.partitionBy(*alignment).orderBy("at"))
    length = F.count("*").over(Window.partitionBy(*alignment, "run"))
    runs = in_place.withColumn("run", run).withColumn("length", length)
    needs = broadcast_if_small(items.select("item", "item_id", "need").distinct())
    return runs.join(needs, "item").where("length >= need").select("doc", "item_id", "pos")


def proximity_matches(words: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """Alignments ``(doc, item_id, shift, share)`` with at least ``share`` of the item's words near their place."""
    sizes = broadcast_if_small(items.groupBy("item", "item_id").agg(F.count("*").alias("size")))
    near = words.select("doc", "item", "shift", "at").distinct().groupBy("doc", "item", "shift").agg(F.count("*").alias("n"))
    found = near.join(sizes, "item").withColumn("share", F.col("n") / F.col("size"))
    return found.where(F.col("share") >= share).select("doc", "item_id", "shift", "share")


def index_for(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` for the terms of ``benchmark``, and the benchmark's coded words."""
    words = item_terms(benchmark, window)
    codes = stored(words.select("term").distinct().withColumn("code", F.monotonically_increasing_id()), "term-codes")
    return build_index(docs, codes), stored(words.join(codes, "term").drop("term"), "benchmark-codes")


def item_parts(items: DataFrame, longest: int = 50) -> DataFrame:
    """The items cut into equal parts of at most ``longest`` words, each an item of its own.

    Added words push the rest of a passage from its place; in a part they push it a few words at most.
    """
    size = F.count("*").over(Window.partitionBy("item"))
    part = F.floor(F.col("at") * F.ceil(F.col("size") / longest) / F.col("size"))
    parts = items.withColumn("size", size).withColumn("item", F.struct("item", part.alias("part")))
    first = F.min("at").over(Window.partitionBy("item"))
    length = F.count("*").over(Window.partitionBy("item")).cast("int")
    parts = parts.withColumn("length", length).withColumn("at", F.col("at") - first)
    parts = parts.withColumn("need", F.least("need", "length")).drop("size", "length")
    return stored(parts, "benchmark-parts")


def near_matches(index: DataFrame, items: DataFrame, slop: int = 4, share: float = 0.8) -> DataFrame:
    """``(doc, item_id, share)``: items of which a part has at least ``share`` of its words near their place."""
    parts = item_parts(items)
    found = proximity_matches(aligned_words(index, parts, slop=slop, share=share), parts, share)
    return found.groupBy("doc", "item_id").agg(F.max("share").alias("share"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from;
    then the items with most words near their place, and the highest share of such words."""
    index, items = index_for(docs, benchmark, window)
    hits = stored(phrase_matches(aligned_words(index, items), items).distinct(), "phrase-hits")
    n_hit = hits.select("doc", "pos").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = n_hit.join(hits.select("doc", "item_id").distinct().groupBy("doc").agg(ids.alias("items")), "doc")
    near = near_matches(index, items).groupBy("doc").agg(ids.alias("near_items"), F.max("share").alias("near_share"))
    docs_read = index.where("code = -1").select("doc", "doc_id", F.col("pos").cast("long").alias("n_words"))
    return docs_read.join(found, "doc", "left").join(near, "doc", "left").select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
        F.coalesce("near_share", F.lit(0.0)).alias("near_share"),
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key)`` of the documents that hold a benchmark passage, exact or with single words changed."""
    index, items = index_for(docs, benchmark, window)
    hits = phrase_matches(aligned_words(index, items), items).select("doc").union(near_matches(index, items).select("doc")).distinct()
    return index.where("code = -1").join(hits, "doc").select("doc_id", "text_key").distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, exact or with single words changed, with their columns as they came."""
    found = broadcast_if_small(distilled(lambda: contaminated(docs, benchmark, window), "contaminated"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (text_key(F.col("row.text")) == F.col("text_key"))
    return rows.join(found, same, "left_anti").select("row.*")


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_benchmark(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"), "near_share",
    )
