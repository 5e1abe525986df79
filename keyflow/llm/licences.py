"""Licence notices in documents, found by comparing passages with templates.

Passages and templates are reduced to lower-case words and compared by the Dice
coefficient of their word pairs. A passage is any run of words, within a line or over
many. The number of word pairs bounds the coefficient, which prunes the search without
losing a passage: a template is taken up only if the text has one of its telling pairs,
and passages start only where enough of its pairs follow within the largest fitting size.

Defined cases: null and empty texts hold no notice; of passages that overlap, the one with
the highest product of coefficient and shared word pairs is reported, so a full text wins
over the short notices in it, and the earlier one on ties; repeated rows report each their
own; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.common import documents
from keyflow.llm.licence_templates import load_templates
from keyflow.session import ship_package

#: Full texts, headers and short notices by licence.
TEMPLATES = load_templates()
_WORD = re.compile(r"\w+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class Template:
    """One template: its word pairs, and the bounds of passages that reach ``least`` with it."""

    def __init__(self, licence: str, counts: Counter, least: float):
        self.licence, self.counts, self.size = licence, counts, counts.total()
        #: Pairs that a passage must share at least, and may have at most.
        self.need = ceil(self.size * least / (2 - least) - 1e-9)
        self.most = int(self.size * (2 - least) / least + 1e-9)

    def telling(self) -> set[tuple[str, str]]:
        """Pairs of which every fitting passage has one: it can lack no more than ``size - need``.
        Pairs of long words are taken, as they are rare in other texts."""
        found, covered = set(), 0
        for pair in sorted(self.counts, key=lambda p: (-len(p[0]) - len(p[1]), p)):
            if covered > self.size - self.need:
                break
            found.add(pair)
            covered += self.counts[pair]
        return found


class Templates:
    """Templates by their telling pairs, and all their pairs by number."""

    def __init__(self, texts: dict[str, list[str]], least: float):
        self.least = least
        counted = [(name, Counter(word_pairs(t))) for name, listed in texts.items() for t in listed]
        self.all = [Template(name, counts, least) for name, counts in counted if counts]
        self.numbers = {pair: i for i, pair in enumerate({p for t in self.all for p in t.counts})}
        self.by_pair: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, template in enumerate(self.all):
            for pair in template.telling():
                self.by_pair[pair].append(i)
        self.by_pair = dict(self.by_pair)
        self.telling = set(self.by_pair)
        self.counted: dict[int, np.ndarray] = {}

    def limits(self, i: int) -> np.ndarray:
        """How often each numbered pair stands in template ``i``; the last place is for unknown pairs."""
        if i not in self.counted:
            counts = self.all[i].counts
            limits = self.counted[i] = np.zeros(len(self.numbers) + 1, np.int16)
            limits[[self.numbers[p] for p in counts]] = list(counts.values())
        return self.counted[i]


def best_passages(numbers: np.ndarray, template: Template, limits: np.ndarray, least: float) -> list[tuple[float, int, int, float]]:
    """``(score, first pair, last pair, dice)`` of passages that fit a template, none overlapping, best first."""
    allowed = limits[numbers]
    hits = np.flatnonzero(allowed)
    if len(hits) < template.need:
        return []
    ends = np.searchsorted(hits, hits + template.most)
    starts = np.flatnonzero(ends - np.arange(len(hits)) >= template.need)
    if not len(starts):
        return []
    # A pair counts only as often as the template has it: not if ``spent``, the place of the
    # earlier pair that used up the last one, is in the passage as well.
    order = np.argsort(numbers[hits], kind="stable")
    same, back = numbers[hits][order], np.arange(len(hits)) - allowed[hits][order]
    spent = np.full(len(hits), -1)
    used_up = (back >= 0) & (same[back] == same)
    spent[order[used_up]] = hits[order[back[used_up]]]
    found = []
    for i in starts:
        first, stop = hits[i], ends[i]
        shared = np.cumsum(spent[i:stop] < first)
        dice = 2 * shared / (hits[i:stop] - first + 1 + template.size)
        at = int(dice.argmax())
        if dice[at] >= least:
            found.append((-float(dice[at]), int(first), int(hits[i + at]), int(shared[at])))
    return [(-dice * shared, first, last, -dice) for dice, first, last, shared in apart(found)]


def apart(passages: list[tuple]) -> list[tuple]:
    """The passages, lowest first element first, without those that share a word with an earlier one."""
    kept, taken = [], set()
    for passage in sorted(passages):
        places = range(passage[1], passage[2] + 2)
        if places[0] not in taken and places[-1] not in taken and taken.isdisjoint(places):
            taken.update(places)
            kept.append(passage)
    return kept


def notices(text: str, templates: Templates) -> list[tuple[int, int, str, float]]:
    """``(first line, last line, licence, dice)`` of the notices in a text, none overlapping."""
    pairs = word_pairs(text)
    telling = templates.telling.intersection(pairs)
    if not telling:
        return []
    numbers = np.array([templates.numbers.get(p, -1) for p in pairs])
    likely = [(templates.all[i], templates.limits(i)) for i in sorted({i for p in telling for i in templates.by_pair[p]})]
    kept, gaps = [], [(0, len(pairs))]
    while gaps:
        low, high = gaps.pop()
        found = [
            (-score, first + low, last + low, dice, template.licence)
            for template, limits in likely
            for score, first, last, dice in best_passages(numbers[low:high], template, limits, templates.least)
        ]
        # What is left between the best passages may hold shorter ones.
        for _, first, last, dice, licence in sorted(apart(found), key=lambda n: n[1]):
            kept.append((first, last, licence, dice))
            gaps.append((low, first - 1))
            low = last + 2
        if found:
            gaps.append((low, high))
        gaps = [(a, b) for a, b in gaps if a < b]
    if not kept:
        return []
    starts = [m.start() for m in _WORD.finditer(text.lower())]
    breaks = [m.start() for m in re.finditer("\n", text.lower())]
    line = lambda word: int(np.searchsorted(breaks, starts[word]))
    return [(line(first), line(last + 1), licence, dice) for first, last, licence, dice in sorted(kept)]


def find_licences(docs: DataFrame, texts: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per notice: ``doc_id``, first and last line (from 0), ``licence`` and ``dice``."""
    ship_package()

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(texts, least)
        for part in parts:
            rows = [(i, *n) for i, text in zip(part["doc_id"], part["text"]) for n in notices(text or "", templates)]
            yield pd.DataFrame(rows, columns=["doc_id", "first_line", "last_line", "licence", "dice"])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, first_line int, last_line int, licence string, dice double"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_licences(spark, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(documents(spark, tables_dir))
