"""Passages that an earlier document has too, found by relative Lempel-Ziv parsing.

Each document is cut into factors that also occur in the reference, which is
every document with a smaller id.  Of every run of ``window`` words, the word
sequence with the least hash is its mark; equal runs have equal marks.
Neighbouring runs with one mark make a segment, and all segments of a mark lie
in one block of the reference, so a segment needs no other block.  In there it
is parsed greedily: from the first run that an earlier document has, the factor
goes on for as long as that document does, and the next run is looked up where
it ends.  Segments overlap by all words but one of a run, so the runs that cross
from one factor to the next are checked as well.

Runs whose mark is in one document only are never shuffled, and copies of a
segment are parsed once.  A mark that very many documents have would make its
block too large; its runs are segments of their own, spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table
from flagstone.llm.word_hashes import run_hashes, word_hashes

MARK_WORDS = 4
#: From so many documents on, the runs of a mark are spread over all blocks.
COMMON_MARK = 10_000
#: Segments in a block of the reference, about, and runs in a segment, at most.
BLOCK_SEGMENTS = 20_000
SEGMENT_RUNS = 100
#: Runs that a task holds before it hands them on, about.
BATCH_RUNS = 500_000


def marks(words: np.ndarray, window: int) -> np.ndarray:
    """The least hash of MARK_WORDS words in each run of ``window`` words."""
    size = min(MARK_WORDS, window)
    hashes = run_hashes(words, size)
    n = len(words) - window + 1
    if n <= 0:
        return hashes[:0]
    least = hashes[:n].copy()
    for k in range(1, window - size + 1):
        np.minimum(least, hashes[k:n + k], out=least)
    return least


def cut_segments(words: np.ndarray, window: int, shared: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments with a shared mark: first run, number of runs, block key and hash of each, and all their runs in a row."""
    mark, runs = marks(words, window), run_hashes(words, window)
    alone = np.isin(mark, common)
    begins = alone.copy()
    begins[1:] |= mark[1:] != mark[:-1]
    begins[::SEGMENT_RUNS] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(mark)))
    at = np.arange(len(mark)) - np.repeat(starts, sizes)
    mixed = run_hashes(runs + at.astype(np.uint64), 1)
    hashes = np.add.reduceat(mixed, starts) if len(starts) else mixed
    kept = np.isin(mark[starts], shared)
    keys = np.where(alone[starts], hashes, mark[starts])
    return starts[kept], sizes[kept], keys[kept], hashes[kept], runs[np.repeat(kept, sizes)]


def parse_block(block: pd.DataFrame) -> pd.DataFrame:
    """The factors of each segment of a block, as first runs and numbers of runs, greedily from the documents before it."""
    sizes = block["runs"].map(len).to_numpy()
    runs, docs = np.concatenate(block["runs"].to_list()), np.repeat(block["reference"].to_numpy(), sizes)
    order = np.lexsort((docs, runs))
    new = np.concatenate([[True], np.diff(runs[order]) != 0])
    earliest = np.empty(len(runs), np.int64)
    earliest[order] = order[new][np.cumsum(new) - 1]
    known = (docs[earliest] < docs).tolist()
    ends = np.cumsum(sizes)
    stops, runs, earliest = np.repeat(ends, sizes).tolist(), runs.tolist(), earliest.tolist()
    firsts, lengths = [], []
    for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
        first, length, at = [], [], begin
        while at < end:
            if not known[at]:
                at += 1
                continue
            place, n = earliest[at], 1
            while at + n < end and place + n < stops[place] and runs[at + n] == runs[place + n]:
                n += 1
            first.append(at - begin)
            length.append(n)
            at += n
        firsts.append(first)
        lengths.append(length)
    return pd.DataFrame({"hash": block["hash"], "reference": block["reference"], "firsts": firsts, "lengths": lengths})


def find_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text_hash, begins, ends``: spans of words, made up of factors, that each text has from earlier documents.

    A span has ``window`` words or more.  Texts without any aren't returned,
    nor are those without a doc_id.  Equal rows are returned once; different
    texts with one doc_id don't refer to each other.  ``text_hash`` is Spark's
    xxhash64 of the text.
    """
    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull())

    def list_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(marks(word_hashes(text), window)).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "marks": found})

    listed = store_table(known.mapInPandas(list_marks, "doc_id long, marks array<long>"), "marks").select(
        "doc_id", F.explode("marks").alias("mark"))
    several = listed.groupBy("mark").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    shared = listed.join(several.select("mark", "n"), "mark").groupBy("doc_id").agg(
        F.collect_set("mark").alias("shared"), F.collect_set(F.when(F.col("n") >= COMMON_MARK, F.col("mark"))).alias("common"))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        doc_id, text_hash = (np.repeat(np.array([r[k] for r in rows], np.int64), [len(r[2]) for r in rows]) for k in (0, 1))
        starts, sizes, keys, hashes, runs = (np.concatenate(x) for x in list(zip(*rows))[2:])
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(doc_id), pa.array(text_hash), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32)),
            pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(runs.view(np.int64)))],
            names=["doc_id", "text_hash", "start", "size", "key", "hash", "runs"])

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_runs = [], 0
        for batch in batches:
            for row in batch.to_pandas().itertuples():
                shared_marks, common = (np.asarray(x, np.int64).view(np.uint64) for x in (row.shared, row.common))
                rows.append((row.doc_id, row.text_hash, *cut_segments(word_hashes(row.text), window, shared_marks, common)))
                n_runs += len(rows[-1][-1])
                if n_runs >= BATCH_RUNS:
                    yield packed(rows)
                    rows, n_runs = [], 0
        if rows:
            yield packed(rows)

    segments = store_table(known.join(shared, "doc_id").mapInArrow(
        list_segments, "doc_id long, text_hash long, start int, size int, key long, hash long, runs array<long>"), "segments")
    distinct = store_table(segments.groupBy("hash").agg(
        F.min("doc_id").alias("reference"), F.any_value("key").alias("key"), F.any_value("runs").alias("runs")), "distinct-segments")
    blocks = distinct.count() // BLOCK_SEGMENTS + 1
    parsed = distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks))).applyInPandas(
        parse_block, "hash long, reference long, firsts array<int>, lengths array<int>")
    # a copy of a segment is one factor of its first document; in that document itself, the parse counts
    copy = F.array(F.struct(F.col("start").alias("first"), F.col("size").alias("length")))
    own = F.zip_with("firsts", "lengths", lambda first, length: F.struct(
        (F.col("start") + first).alias("first"), length.alias("length")))
    found = segments.select("doc_id", "text_hash", "start", "size", "hash").join(parsed, "hash").select(
        "doc_id", "text_hash", F.when(F.col("doc_id") > F.col("reference"), copy).otherwise(own).alias("factors")).where(
        F.size("factors") > 0).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.flatten(F.collect_set("factors"))).alias("factors"))

    def join_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begins, ends = [], []
            for first, length in zip(batch["first"], batch["length"]):
                after = first + length
                gap = np.flatnonzero(first[1:] > after[:-1])
                begins.append(first[np.append(0, gap + 1)])
                ends.append(after[np.append(gap, len(after) - 1)] + window - 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "begins": begins, "ends": ends})

    return found.select("doc_id", "text_hash", F.col("factors.first").alias("first"), F.col("factors.length").alias("length")
                        ).mapInPandas(join_factors, "doc_id long, text_hash long, begins array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words that an earlier document has.

    A word goes if it lies in ``window`` words in a row that also start in a
    document with a smaller doc_id.  ``kept`` joins the other words by one
    space.  Words are parted by ASCII white space; null texts have none.
    Documents without a doc_id lose nothing and count as no reference.
    Repeated rows are treated alike; other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"]):
                words = (text or "").encode().split()
                if begins is None:
                    rows.append((len(words), 0, b" ".join(words).decode()))
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, ends, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                rows.append((len(words), len(words) - len(kept), b" ".join([words[k] for k in kept]).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
            yield out

    return docs.join(store_table(find_repeats(docs, window), "repeats"), ["doc_id", "text_hash"], "left").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept string")
