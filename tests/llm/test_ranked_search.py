"""Ranked search against scoring every document for every item; all texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from flagstone.llm import queries, ranked_search

LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, most=50):
    """Plain scoring of all documents; rows are (item_id, rank, doc_id, score)."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    number = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    within = Counter(t for _, c in counts for t in c)
    joined = {}
    for item, text in items:
        if item is not None:
            joined.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in joined.items():
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * within[t] + 1))) for t in own}
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * number // length if length else 0
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)] + ["Über", "straße", "ÉTÉ", "a1", "İ"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(random.choice(words, n, p=share / share.sum()))
    docs = [(k, text(random.integers(1, 80))) for k in range(400)]
    docs += [(400 + k, docs[7][1]) for k in range(90)]  # more copies than ranks
    docs += [(600, None), (601, ""), (602, "?! --"), (603, text(30_000)), (7, "W1 w1,w2_w3"), (None, docs[7][1])]
    items = [(k, text(random.integers(1, 30))) for k in range(12)]
    items += [(20, " ".join(words)), (21, None), (22, "..."), (23, "nowhere"), (24, docs[7][1]), (24, "w5 w6"), (None, "w1")]
    return docs, items


@pytest.mark.parametrize("block, passes", [(8_000_000, 10_000_000), (2000, 500)])
def test_equals_scoring_everything(spark, monkeypatch, tables, block, passes):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "PIECE", block // 20)
    docs, items = tables
    got = ranked_search.rank_documents(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item_id string"),
                                       spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
                                       pass_chars=passes)
    assert sorted(map(tuple, got.collect())) == expected(docs, items)


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.rank_documents(docs, items).count() == 0
    some = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, some).count() == 0


def test_documents_for_benchmark(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = queries.ranked_documents(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items)
