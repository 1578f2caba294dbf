"""Language of a text by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to four bytes with the counts
of the bytes that followed.  A byte costs minus the logarithm of its
probability in the longest context that has seen it; each longer known
context that hasn't adds the cost of its escape.  The language in which the
whole text is shortest wins.  Statistics are fixed after training, and
contexts don't reach across white space, so each distinct word is scored once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm.shared import text_slices

ORDER = 4
#: Labelled texts that train a language, chosen by hash; about this many of each language.
TEXTS_PER_LANGUAGE = 400
MOST_LANGUAGES = 500
MOST_WORDS = 700_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def grams(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Codes of each byte with its 0 to ORDER preceding bytes, which of them exist, and each byte's word.

    A word begins after one space, which its first contexts hold, and ends with the next.
    """
    text = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8).astype(np.uint64)
    at = np.arange(len(text))
    space = np.maximum.accumulate(np.where(text == 32, at, 0))
    reach = at[1:] - space[:-1]
    codes, known = [text[1:]], [np.ones(len(at) - 1, bool)]
    for k in range(1, ORDER + 1):
        before = np.zeros(len(at) - 1, np.uint64)
        before[k - 1:] = text[:len(text) - k]
        codes.append(codes[-1] | before << np.uint64(8 * k))
        known.append(reach >= k)
    return codes, known, np.cumsum(text[:-1] == 32) - 1


@dataclass
class ContextTree:
    """Costs in bits: of each byte after each context, and of leaving a context."""

    codes: list[np.ndarray] = field(default_factory=list)
    bits: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    escapes: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, counts: pd.DataFrame) -> ContextTree:
        """``counts``: size of the context, code of context and byte, and how often they occur."""
        tree = cls()
        for k in range(ORDER + 1):
            own = counts[counts["size"] == k].sort_values("code")
            code, n = own["code"].to_numpy(np.uint64), own["n"].to_numpy(np.float64)
            context, at = np.unique(code >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(at, n, len(context)), np.bincount(at, minlength=len(context))
            tree.codes.append(code)
            tree.bits.append((np.log2(total + kinds)[at] - np.log2(n)).astype(np.float32))
            tree.contexts.append(context)
            tree.escapes.append((np.log2(total + kinds) - np.log2(kinds)).astype(np.float32))
        return tree

    def cost(self, codes: list[np.ndarray], known: list[np.ndarray]) -> np.ndarray:
        """Bits of each byte."""
        cost, left = np.zeros(len(codes[0])), np.arange(len(codes[0]))
        for k in reversed(range(ORDER + 1)):
            use = known[k][left]
            there, skipped = left[use], left[~use]
            found, bits = look_up(self.codes[k], self.bits[k], codes[k][there])
            cost[there] += bits
            there = there[~found]
            cost[there] += look_up(self.contexts[k], self.escapes[k], codes[k][there] >> np.uint64(8))[1]
            left = np.concatenate((there, skipped))
        cost[left] += 8  # a byte that the language hasn't shown
        return cost


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted keys exist, and their values, else 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0)


class WordCosts(dict):
    """Cost of each distinct word in every language, kept for later batches."""

    def __init__(self, trees: list[ContextTree]):
        self.trees, self.new, self.costs = trees, [], np.zeros((0, len(trees)))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.costs) + len(self.new)
        self.new.append(word)
        return number

    def of(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (rows) in each language (columns)."""
        if len(self) > MOST_WORDS:
            self.clear()
            self.costs = self.costs[:0]
        numbers = [np.fromiter(map(self.__getitem__, words := text.split()), np.int64, len(words)) for text in texts]
        if self.new:
            codes, known, word = grams(["_".join(w.split(" ")) for w in self.new])
            fresh = [np.bincount(word, tree.cost(codes, known), len(self.new)) for tree in self.trees]
            self.costs, self.new = np.vstack((self.costs, np.array(fresh).T)), []
        return np.array([self.costs[n].sum(axis=0) for n in numbers])


def train_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, ContextTree]:
    """Context trees of the languages in ``lang``, from whole texts of a bounded sample.

    Rows with null text or lang are left out, and copies of a text count once.
    The sample takes about ``texts_per_language`` distinct texts of each
    language by their hash, all texts of a language that has fewer.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    # counted by hash, so that only the sample's texts are shuffled
    sizes = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["count"]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in text_slices(texts):
                    codes, known, _ = grams([w for text in part for w in text.lower().split()])
                    for k in range(ORDER + 1):
                        code, n = np.unique(codes[k][known[k]], return_counts=True)
                        yield pd.DataFrame({"lang": lang, "size": k, "code": code.astype(np.int64), "n": n})

    counts = sample.mapInPandas(count, "lang string, size int, code long, n long").groupBy(
        "lang", "size", "code").agg(F.sum("n").alias("n")).toPandas()
    return {lang: ContextTree.of(own) for lang, own in sorted(counts.groupby("lang"), key=lambda x: x[0])}


def predicted_language(text: Column, languages: dict[str, ContextTree]) -> Column:
    """Struct ``lang_pred, score`` of a text.

    ``score`` is the winner's share among all languages when each weighs two
    to the power of minus its bits.  Null texts, texts without a letter, and
    all texts if no language was learned are 'und' with score 0.  Ties go to
    the first language by name.
    """
    sent = SparkSession.active().sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*sent.value, UNKNOWN], object)
        costs = WordCosts(list(sent.value.values()))
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            done = 0
            for texts in text_slices(batch) if sent.value else ():
                bits = costs.of([text.lower() for text in texts])
                lettered = np.array([LETTER.search(text) is not None for text in texts])
                own = slice(done, done := done + len(texts))
                best[own] = np.where(lettered, bits.argmin(axis=1), len(names) - 1)
                score[own] = lettered / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return predict(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that training leaves out, one in ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
