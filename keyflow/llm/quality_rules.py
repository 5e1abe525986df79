"""Quality rules for documents, with a verdict on the hosts they come from.

Every document is measured (length, symbols, repeated lines and repeated word windows)
and held against the rules. Failures are summed per host, each host's failure rate is
shrunk towards the corpus by a beta prior fitted to all hosts, and the host verdicts are
joined back to the documents: a host with two bad pages is not condemned by them, one
with two million is.

Defined cases: a null or empty text has no words and fails; null hosts form one host;
repeated rows are measured and counted each; an empty table gives an empty result; the
columns of the input stay inside the struct ``doc``, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.llm.common import broadcast_if_small, documents, words
from keyflow.session import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, keep: list[str], text: str = "text", host: str = "source") -> DataFrame:
    """The columns ``keep`` as a struct ``doc``, the host, and the measures of each text."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    found = docs.select(
        F.struct(*keep).alias("doc"),
        F.col(host).alias("host"),
        F.length(F.regexp_replace(value, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        words(F.col(text)).alias("words"),
    )
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    found = found.select(
        "doc", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    return _count_repeated_words(found).select("doc", "host", *MEASURES)


def _count_repeated_words(found: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by windows that occur twice or more.

    Sorting (window, position) puts equal windows side by side. The positions of those
    are sorted again, and each covers the words up to the next one, three at most.
    """
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    found = found.withColumn("ordered", F.when(has_repeats, F.sort_array(pairs)))
    twice = F.filter(
        "ordered",
        lambda x, i: (x["window"] == F.get("ordered", i - 1)["window"]) | (x["window"] == F.get("ordered", i + 1)["window"]),
    )
    found = found.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.transform("starts", lambda at, i: F.coalesce(F.least(F.get("starts", i + 1) - at, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def base_failed(min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """Too short, or made mostly of repeated word windows."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def breaks_style(max_symbols: float = 0.3, max_dup_lines: float = 0.1) -> Column:
    """Many symbols per word (markup, lists of links), or many lines that repeat earlier ones."""
    return (F.col("n_symbols") > max_symbols * F.col("n_words")) | (F.col("n_dup_lines") > max_dup_lines * F.col("n_words"))


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate, and whether it is above ``max_rate``.

    The beta prior comes from the mean and the variance of the hosts' own rates, less the
    variance that their finite numbers of documents explain; two numbers reach the caller.
    """
    hosts = stored(
        measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if(F.col("failed")).alias("n_failed")),
        "quality-hosts",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    within = (mean or 0.0) * (1 - (mean or 0.0))
    between = (variance or 0.0) - within * (sampling or 0.0)
    strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunk = (F.col("n_failed") + strength * (mean or 0.0)) / (F.col("n_docs") + strength)
    return hosts.select("*", shrunk.alias("host_rate")).withColumn("bad_host", F.col("host_rate") > max_rate)


def judge(docs: DataFrame, keep: list[str], text: str = "text", host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """The measures of every document, ``base_failed``, its host's shrunk failure rate and ``kept``.

    A document is kept if it breaks no rule and its host's rate is not above ``max_host_rate``.
    """
    measured = measure(docs, keep, text, host).withColumn("base_failed", base_failed())
    measured = stored(measured.withColumn("failed", F.col("base_failed") | breaks_style()), "quality-measures")
    hosts = broadcast_if_small(host_verdicts(measured, max_host_rate).select(F.col("host").alias("of"), "host_rate", "bad_host"))
    joined = measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left")
    return joined.select("doc", *MEASURES, "base_failed", "host_rate", (~F.col("failed") & ~F.col("bad_host")).alias("kept"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(documents(spark, tables_dir), ["doc_id"]).select("doc.doc_id", *MEASURES, "base_failed", "kept", "host_rate")


def keep_good_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """The documents that pass, with their columns as they came.

    The texts are measured twice, for the hosts and for the verdict, which costs less than to store
    or shuffle them with their measures.
    """
    measured = measure(docs, [f"`{c}`" for c in docs.columns]).withColumn("failed", base_failed() | breaks_style())
    hosts = broadcast_if_small(host_verdicts(measured, max_host_rate).select(F.col("host").alias("of"), "bad_host"))
    joined = measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left")
    return joined.where(F.when(F.col("bad_host"), False).otherwise(~F.col("failed"))).select("doc.*")
