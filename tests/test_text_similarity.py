"""The similarity join where very many texts share one word set."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from flagstone.operators import text_similarity as TS

WORDS = ("door", "gym", "lift", "pool", "roof", "yard")


def texts_of(spark, counts, right=None):
    """Texts that repeat the words by the given counts; ids are the rows' numbers."""
    rows = [(f"{i:06d}", " ".join(f"{w} " * int(c) for w, c in zip(WORDS, row))) for i, row in enumerate(counts)]
    ids = F.col("tid").cast("int")
    return spark.createDataFrame(rows, "tid string, text string").withColumns(
        {"left": F.lit(True) if right is None else ids % 3 != 0, "right": F.lit(True) if right is None else ids < right})


def similar(counts, threshold):
    """Brute force, a thousand rows at a time, with exact products of whole numbers."""
    counts = counts.astype(float)  # still exact, and much faster
    norms = (counts * counts).sum(1)
    for start in range(0, len(counts), 1000):
        part = counts[start:start + 1000]
        cosine = (part @ counts.T) / np.sqrt((norms[start:start + 1000, None] * norms[None, :]))
        for i, j in zip(*np.nonzero(cosine >= threshold)):
            if start + i != j:
                yield start + int(i), int(j)


def test_split_signatures_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(TS, "BLOCK_TEXTS", 16)
    counts = np.array(list(itertools.product(range(4), repeat=4)))[1:]  # also texts that lack words
    counts = np.hstack([counts, np.zeros((len(counts), 2), int)])
    for few, (threshold, right) in itertools.product([0, 65_536], [(0.8, None), (0.97, 100), (1.0, None)]):
        monkeypatch.setattr(TS, "FEW_TEXTS", few)
        got = {(int(r.a), int(r.b)) for r in TS.similarity_join(texts_of(spark, counts, right), threshold).collect()}
        assert got == {(a, b) for a, b in similar(counts, threshold) if right is None or (a % 3 != 0 and b < right)}


def test_words_are_compared_in_parts(monkeypatch):
    import pandas as pd
    entries = [[{"word": w, "cnt": c} for w, c in zip(WORDS, row)] for row in [(1, 2, 3, 4, 5, 6), (6, 5, 4, 3, 2, 1)]]
    block = pd.DataFrame({"tid": ["x", "y"], "n": [91, 91], "m": entries})
    for size in (1, 4, 1024):
        monkeypatch.setattr(TS, "BLOCK_WORDS", size)
        assert len(TS._similar_in_blocks(56 / 91)(block, block)) == 2
        assert len(TS._similar_in_blocks(57 / 91)(block, block)) == 0
    assert TS._similar_in_blocks(0.5)(block, block[:0]).empty


def test_fifty_thousand_texts_over_one_word_set(spark, monkeypatch):
    monkeypatch.setattr(TS, "FEW_TEXTS", 0)
    rng = np.random.default_rng(5)
    counts = np.unique(rng.integers(1, 12, (52_000, 6)), axis=0)[:50_000]
    assert len(counts) == 50_000
    threshold = 0.9998
    pairs = TS.similarity_join(texts_of(spark, counts), threshold)
    assert {(int(r.a), int(r.b)) for r in pairs.collect()} == set(similar(counts, threshold))


def test_few_texts_are_compared_without_signatures(spark, monkeypatch):
    """At a low threshold each text has very many signatures."""
    monkeypatch.setattr(TS, "_signature_column", None)
    counts = np.array(list(itertools.product(range(1, 4), repeat=6)))
    got = {(int(r.a), int(r.b)) for r in TS.similarity_join(texts_of(spark, counts), 0.9).collect()}
    assert got == set(similar(counts, 0.9))


def test_long_and_short_texts_give_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(TS, "FEW_TEXTS", 0)
    counts = np.array(list(itertools.product(range(3), repeat=5)))[1:]
    counts = np.hstack([counts, np.zeros((len(counts), 1), int)])
    for word_pairs in (0, 32_768):  # long texts in blocks or not
        monkeypatch.setattr(TS, "WORD_PAIRS", word_pairs)
        got = [(int(r.a), int(r.b)) for r in TS.similarity_join(texts_of(spark, counts, 200), 0.85, 3).collect()]
        assert sorted(got) == sorted((a, b) for a, b in similar(counts, 0.85) if a % 3 != 0 and b < 200)


def test_unscored_pairs_are_never_shuffled(spark, monkeypatch):
    """Texts that share a signature or band are far more than the similar ones."""
    from flagstone.operators.text_lsh import approximate_similarity_join
    monkeypatch.setattr(TS, "FEW_TEXTS", 0)
    texts = texts_of(spark, np.array(list(itertools.product(range(1, 3), repeat=6))))
    for join in (TS.similarity_join, approximate_similarity_join):
        plan = join(texts, 0.95)._jdf.queryExecution().optimizedPlan().toString()
        assert "InPandas" in plan and "NOT (a" not in plan
