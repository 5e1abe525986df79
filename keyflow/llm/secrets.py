"""Secrets in documents: known credential formats, and strings too random to be words.

Long strings of letters, digits and symbols are candidates. A window slides over each
one; the Shannon entropy of its characters is kept up to date from the counts of the
character that leaves and the one that enters. A string whose window goes above the limit
of its character class is a secret, unless the allow list knows it. Parts that a known format
covers, and stand-ins for secrets, are taken out first, and what is left is judged by itself.

Defined cases: a null text is empty; repeated rows give repeated results; matches do not
overlap within a kind and are taken from the left; random strings over 275 characters are
reported in pieces; an empty table gives an empty result. Offsets count code points.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.llm.common import documents

_VALUE = "[A-Za-z0-9+/_.=-]+"
_ASSIGN = f"((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?({_VALUE})"
#: Known formats by kind, in the order that breaks ties.
FORMATS = {"assign": _ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
_RANDOM_CHAR = "[A-Za-z0-9+/_=-]"
#: A piece of a long string; the last one takes in a rest that is too short for a piece of its own.
RANDOM = f"{_RANDOM_CHAR}{{20,256}}(?:{_RANDOM_CHAR}{{1,19}}(?!{_RANDOM_CHAR}))?"
WINDOW = 20
#: Bits per character that a window must exceed: hexadecimal strings, all others.
ENTROPY_HEX, ENTROPY_ANY = 3.0, 3.7
#: Words and paths, numbers and dates, and UUIDs.
ALLOWED = [
    "^[A-Za-z+/_=-]+$",
    "^[0-9+/_=-]+$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
]
#: Stand-ins for secrets in manuals, in upper or lower case.
STAND_INS = ["example", "placeholder", "changeme", "yourkey", "your_key", "your-key", "xxxxxx", "012345678", "abcdefgh"]
_BLOCK = 256


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, n: total + n)


def locate(table: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add ``name``: an array of ``(start, end, found)`` for all matches of ``pattern`` in ``text``.

    A match starts where the text before it ends, so the lengths of the gaps and of the
    matches are summed: whole blocks of them once, the rest of a block for each match.
    """
    has_match = F.col("text").rlike(pattern)
    table = table.withColumn("_found", F.when(has_match, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    table = table.withColumn("_gaps", F.when(has_match, F.split("text", pattern, -1)))
    steps = F.transform("_found", lambda found, i: F.length(found) + F.length(F.get("_gaps", i)))
    table = table.withColumn("_steps", steps)
    blocks = F.sequence(F.lit(0), F.floor(F.size("_steps") / _BLOCK).cast("int"))
    sums = F.when(has_match, F.transform(blocks, lambda b: _total(F.slice("_steps", b * _BLOCK + 1, _BLOCK))))
    table = table.withColumn("_sums", sums)
    table = table.withColumn("_before", F.transform("_sums", lambda _, b: _total(F.slice("_sums", F.lit(1), b))))

    def span(found: Column, i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        inside = _total(F.slice("_steps", block * _BLOCK + 1, i - block * _BLOCK))
        start = F.get("_before", block) + inside + F.length(F.get("_gaps", i))
        return F.struct(start.alias("start"), (start + F.length(found)).alias("end"), found.alias("found"))

    spans = F.when(F.size("_before") > 0, F.transform("_found", span))
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    table = table.withColumn(name, F.coalesce(spans, empty))
    return table.drop("_found", "_gaps", "_steps", "_sums", "_before")


def _times_log(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any window of ``value``."""

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    first = F.substring(value, 1, window)
    start = F.aggregate(F.split(first, ""), F.lit(0.0), lambda total, char: total + F.log2(count(first, char)))

    def slide(state: Column, at: Column) -> Column:
        leaves, enters = F.substr(value, at, F.lit(1)), F.substr(value, at + window, F.lit(1))
        stays = F.substr(value, at + 1, F.lit(window - 1))
        out, into = count(stays, leaves), count(stays, enters)
        total = state["total"] - _times_log(out + 1) + _times_log(out) - _times_log(into) + _times_log(into + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    longer = F.length(value) > window
    moves = F.when(longer, F.sequence(F.lit(1), F.length(value) - window)).otherwise(F.array().cast("array<int>"))
    state = F.struct(start.alias("total"), start.alias("least"))
    return F.lit(log2(window)) - F.aggregate(moves, state, slide, lambda state: state["least"]) / window


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.when(value.rlike("^[0-9A-Fa-f]+$"), ENTROPY_HEX).otherwise(ENTROPY_ANY)
    return F.when((F.length(value) < WINDOW) | allowed, False).otherwise(highest_entropy(value) > limit)


def _open_parts(s: Column) -> Column:
    """A string cut where known formats and stand-ins cover it, each covered character leaving an empty part."""

    def cover(text: Column, k: Column) -> Column:
        start, end = F.greatest(k["start"], s["start"]), F.least(k["end"], s["end"])
        return F.overlay(text, F.repeat(F.lit(" "), end - start), start - s["start"] + 1, end - start)

    known = F.filter("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    left = F.aggregate(known, s["found"], cover)
    for word in STAND_INS:
        left = F.regexp_replace(left, f"(?i){word}", " " * len(word))
    return F.split(left, " ")


def _placed(s: Column) -> Column:
    """The parts of a string as spans of the document."""

    def span(part: Column, i: Column) -> Column:
        start = s["start"] + i + _total(F.transform(F.slice(s["parts"], F.lit(1), i), F.length))
        return F.struct(start.alias("start"), (start + F.length(part)).alias("end"), part.alias("found"))

    return F.transform(s["parts"], span)


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Per document the columns ``keep`` as ``doc``, the spans of each known format, and ``random``."""
    table = docs.select(F.struct(*keep).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in FORMATS.items():
        table = locate(table, kind, pattern)
    table = table.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], _ASSIGN, 2)) >= 8))
    table = locate(table, "random", RANDOM)
    known = F.concat(*FORMATS)
    table = table.withColumn("known", known)

    table = table.withColumn("random", F.transform("random", lambda s: F.struct(s["start"], _open_parts(s).alias("parts"))))
    parts = F.flatten(F.transform("random", _placed))
    return table.withColumn("random", F.filter(parts, lambda s: _is_random(s["found"]))).drop("text", "known")


def span_list(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of ``kinds``, comma-joined."""

    def of_kind(order: int, kind: str) -> Column:
        text = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(order).alias("order"), text(s).alias("text")))

    placed = [of_kind(i, kind) for i, kind in enumerate(kinds)]
    return F.concat_ws(",", F.transform(F.sort_array(F.concat(*placed)), lambda s: s["text"]))


def document_secrets_of(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the known spans, and all spans, per document."""
    found = find_secrets(docs, ["doc_id"])
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in [*FORMATS, "random"]]
    return found.select(
        "doc.doc_id", *counts[:3],
        F.sha2(span_list(list(FORMATS)), 256).alias("base_sha256"),
        span_list([*FORMATS, "random"]).alias("spans"), counts[3],
    )


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return document_secrets_of(documents(spark, tables_dir))
