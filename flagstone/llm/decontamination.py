"""Benchmark passages in training documents, found by Wu-Manber search over words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import text_slices

#: Digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Characters of test items searched for in one pass; bounds what is sent to the tasks.
PASS_CHARS = 10_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A to Z."""
    return WORD.findall(text.encode().lower()) if text else []


class PassageSearch:
    """Wu-Manber search for many word sequences at once.

    The last ``block`` words under the search window tell how far the window
    can move before any pattern may end there.  Where it can't move, patterns
    with these words at that place, and with the same first words, are
    compared in full.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.reach = min(map(len, patterns), default=1)
        self.block = min(2, self.reach)
        self.far = self.reach - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, self.reach + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), self.reach - end)
            self.ending[block][pattern[:self.block]].append((list(pattern), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every occurrence, by start."""
        end, n, size, far = self.reach, len(words), self.block, self.far
        shift = self.shift.get
        while end <= n:
            block = tuple(words[end - size:end])
            move = shift(block, far)
            if move == 0:
                start, move = end - self.reach, 1
                for pattern, items in self.ending[block].get(tuple(words[start:start + size]), ()):
                    if words[start:start + len(pattern)] == pattern:
                        yield start, start + len(pattern), items
            end += move


def searches(items: Iterable[tuple[list[str], str]], window: int) -> list[PassageSearch]:
    """One search for all full windows, and one for the items that are shorter, if any."""
    full, short = defaultdict(set), defaultdict(set)
    for names, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            (full if len(words) >= window else short)[tuple(words[start:start + window])].update(names)
    return [PassageSearch(patterns) for patterns in (full, short) if patterns]


def benchmark_passages(text: Column, benchmark: DataFrame, window: int = 13, pass_chars: int = PASS_CHARS) -> Column:
    """What a text has of the benchmark: struct ``n_words, n_hit, hits, items``.

    A passage is ``window`` words in a row of an item, or a whole item of
    fewer words.  ``hits`` lists the hit word ranges as start, end, start,
    end ... without overlap and ``n_hit`` counts their words; ``items`` has
    the item_ids, sorted as strings.  Null texts have no words; items with a
    null item_id hit words but aren't named.  Items are sent to the tasks in
    as many parts as their size needs, and the text is searched for each.
    """
    texts = benchmark.where(F.length("text") > 0).groupBy("text").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("names"))
    passes = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    found = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        items = benchmark.sparkSession.sparkContext.broadcast([(r.names, r.text) for r in part.collect()])
        found = _search(items, window)(text, found["hits"], found["items"])
    return found


def _search(items, window: int):
    @F.pandas_udf("n_words long, n_hit long, hits array<int>, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = searches(items.value, window)
        for batch, *earlier in batches:
            rows, before = [], zip(*earlier)
            for texts in text_slices(batch):
                for text, (hits, names) in zip(texts, before):
                    words = words_of(text)
                    spans, named = list(zip(hits[::2], hits[1::2])), set(names)
                    for table in tables:
                        for start, end, own in table.find(words):
                            spans.append((start, end))
                            named |= own
                    spans = joined(spans)
                    rows.append((len(words), sum(end - start for start, end in spans),
                                 [x for span in spans for x in span], sorted(named)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return search


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping ranges made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def contaminated(passages: Column, share: int = 20) -> Column:
    """At least one word in ``share`` lies in a benchmark passage."""
    return (passages["n_hit"] > 0) & (share * passages["n_hit"] >= passages["n_words"])
