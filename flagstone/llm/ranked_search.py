"""Ranked search of documents by the words they share with each query text.

Documents are indexed in blocks that hold, for each query term, the documents
it occurs in.  For each query text, bitmaps over its terms tell which of them a
document has, and documents with the same terms form a group.  A group's
highest possible score follows from its terms alone, so groups are scored from
the highest down until no further one can reach the best found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table, text_slices

#: Characters of query texts searched for in one pass; bounds what is sent to the tasks.
PASS_CHARS = 10_000_000
#: Characters of text that become one block.
BLOCK_CHARS = 8_000_000
#: Bytes of one text that are split into words at a time.
PIECE = 4_000_000
#: Query terms that fit in one bitmap.
BITS = 62
#: Digits, letters and everything beyond ASCII belong to words; A to Z become lower case, the rest blank.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())

INDEX = ("docs binary, named binary, sizes binary, terms array<int>, found array<long>, places binary, times binary, "
         "documents long, words long")


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    data, at = text.encode().translate(WORD_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class Query(NamedTuple):
    item: object
    terms: np.ndarray


def read_queries(rows: list) -> tuple[dict[bytes, int], list[Query]]:
    """Numbers of all terms, and the distinct terms of each query; texts with one item_id are one query."""
    terms: dict[object, set[bytes]] = {}
    for item, text in rows:
        terms.setdefault(item, set()).update(word for part in words_of(text) for word in part)
    numbers = {term: k for k, term in enumerate(sorted(set().union(*terms.values())))}
    return numbers, [Query(item, np.array(sorted(numbers[t] for t in own), np.int64)) for item, own in terms.items() if own]


def index_block(ids: pd.Series, named: pd.Series, texts: list[str], numbers: dict[bytes, int]) -> list:
    """One row of the index: the documents' word counts, and per term the documents it is in and how often."""
    sizes, found = np.zeros(len(texts), np.int64), []
    for k, text in enumerate(texts):
        for words in words_of(text):
            sizes[k] += len(words)
            term = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
            found.append(term[term >= 0] * len(texts) + k)
    pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    terms, documents = np.unique(pairs // len(texts), return_counts=True)
    return [ids.to_numpy(np.int64).tobytes(), named.to_numpy(bool).tobytes(), sizes.tobytes(), terms.tolist(), documents.tolist(),
            (pairs % len(texts)).astype(np.int32).tobytes(), times.astype(np.int32).tobytes(),
            np.count_nonzero(sizes), sizes.sum()]


class Block:
    """An indexed block with the scores that each term adds to its documents."""

    def __init__(self, row, weights: np.ndarray, documents: int, words: int):
        self.ids, self.named, sizes = (np.frombuffer(x, t) for x, t in ((row.docs, np.int64), (row.named, bool), (row.sizes, np.int64)))
        distinct, which = np.unique(sizes, return_inverse=True)
        length = np.array([50 + 50 * n * documents // words for n in distinct.tolist()], np.int64)[which]
        places, times = np.frombuffer(row.places, np.int32), np.frombuffer(row.times, np.int32).astype(np.int64)
        ends = np.cumsum(row.found)[:-1]
        score = 1_000_000_000 * times // (1000 * times + 20 * length[places]) * np.repeat(weights[row.terms], row.found)
        self.parts = {term: part for term, *part in zip(row.terms, np.split(places, ends), np.split(score, ends))}

    def groups(self, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document, by which of the terms it has, and the highest possible score of each group."""
        group, bound = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for at in range(0, len(terms), BITS):
            mask, part = np.zeros(len(self.ids), np.int64), terms[at:at + BITS]
            for bit, term in enumerate(part):
                mask[self.parts[term][0]] |= 1 << bit
            masks, which = np.unique(mask, return_inverse=True)
            highest = (masks[:, None] >> np.arange(len(part)) & 1) @ np.array([self.parts[t][1].max() for t in part])
            pairs, group = np.unique(group * len(masks) + which, return_inverse=True)
            bound = bound[pairs // len(masks)] + highest[pairs % len(masks)]
        return group, bound

    def scores(self, places: np.ndarray, terms: list[int]) -> np.ndarray:
        """Exact scores of some documents, given in ascending order."""
        total = np.zeros(len(places), np.int64)
        for term in terms:
            own, score = self.parts[term]
            at = np.minimum(np.searchsorted(own, places), len(own) - 1)
            total += np.where(own[at] == places, score[at], 0)
        return total

    def add_best(self, terms: np.ndarray, most: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best scores and doc_ids among those known and those of this block."""
        score, ids = best
        terms = [t for t in terms.tolist() if t in self.parts]
        group, bound = self.groups(terms)
        able = np.flatnonzero(self.named & (bound[group] > 0))
        bound = bound[group[able]]
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 2 * most
        while at < len(order) and (len(score) < most or bound[order[at]] >= score[-1]):
            places = np.sort(able[order[at:at + step]])
            score = np.concatenate((score, self.scores(places, terms)))
            ids = np.concatenate((ids, self.ids[places]))
            first = np.lexsort((ids, -score))[:most]
            score, ids = score[first], ids[first]
            at, step = at + step, step * 2
        return score[score > 0], ids[score > 0]


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents for each item.

    A document scores for each distinct term of the item it has, more for rare
    terms and for frequent use, less the longer it is.  Equal scores go by
    ascending doc_id; documents without a term of the item are left out, so an
    item without terms has no rows.

    Null texts have no terms.  Documents without a doc_id count in all
    frequencies but can't be returned, and items without an item_id are
    ignored.  Rows that repeat a doc_id are documents of their own; the texts
    of a repeated item_id together are one item.  Other columns are ignored.
    Items are sent to the tasks in as many parts as their size needs.
    """
    spark = docs.sparkSession
    texts = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    kind = items.schema["item_id"].dataType.simpleString()
    best = None
    for k in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        part = _rank(docs, spark.sparkContext.broadcast([tuple(row) for row in rows]), kind, most)
        best = part if best is None else best.unionByName(part)
    return best


def _rank(docs: DataFrame, items, kind: str, most: int) -> DataFrame:
    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, names = read_queries(items.value)[0], [column.split()[0] for column in INDEX.split(", ")]
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], BLOCK_CHARS):
                here = slice(at, at + len(texts))
                yield pd.DataFrame([index_block(batch["doc_id"][here], batch["named"][here], texts, numbers)], columns=names)
                at += len(texts)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                       F.col("doc_id").isNotNull().alias("named"), "text")
    index = store_table(rows.mapInPandas(indexed, INDEX), "term-index")
    documents, words = (n or 0 for n in index.agg(F.sum("documents"), F.sum("words")).first())
    # as many rows as the items sent to the tasks have distinct terms
    found = index.select(F.explode(F.arrays_zip("terms", "found")).alias("term")).groupBy("term.terms").agg(F.sum("term.found")).collect()
    weights = np.zeros(1 + max((term for term, _ in found), default=0), np.int64)
    for term, count in found:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
    weights = docs.sparkSession.sparkContext.broadcast(weights)

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = read_queries(items.value)[1]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.words:
                    block = Block(row, weights.value, documents, words)
                    best = [block.add_best(query.terms, most, known) for query, known in zip(queries, best)]
        for query, (score, ids) in zip(queries, best):
            yield pd.DataFrame({"item_id": [query.item] * len(ids), "doc_id": ids, "score": score})

    found = index.mapInPandas(ranked, f"item_id {kind}, doc_id long, score long")
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")
