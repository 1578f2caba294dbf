"""Near duplicates, repeated passages and components against brute force over small made-up texts."""

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from flagstone.llm import near_duplicates as near
from flagstone.llm import repeated_passages
from flagstone.llm.components import connected_components
from flagstone.llm.repeated_passages import find_repeats, remove_repeats

DOC = "doc_id long, text string, team string, n_shingles int, starts int"


def components(nodes, pairs):
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def made_up(seed):
    random.seed(seed)
    draw = lambda n: [random.choice("a b c d e f g h Ä é, x1 THE the".split()) + random.choice(["", "", "q", "r", "s"]) for _ in range(n)]
    common, texts = draw(30), []
    for k in range(70):
        words = draw(random.choice([0, 1, 3, 5, 13, 60, 90]))
        if texts and random.random() < 0.5:  # a near copy
            words = list(random.choice(texts))
            for _ in range(random.randrange(4)):
                if words:
                    words[random.randrange(len(words))] = random.choice("uvw")
        if random.random() < 0.3:
            words = words[:20] + common[random.randrange(9):] + words[20:]
        texts.append(words)
    rows = [(k * 7 % 71, random.choice([" ", "\n", " \t"]).join(w), "x", 1, 1) for k, w in enumerate(texts)]
    return [*rows, (100, None, "x", 1, 1), (None, rows[5][1], "x", 1, 1), (None, None, "x", 1, 1), rows[9]]


@pytest.mark.parametrize("seed, frequent", [(1, 1_000_000), (2, 3)])
def test_near_duplicates(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(near, "FREQUENT", frequent)
    monkeypatch.setattr(near, "GROUP_SETS", 3)
    monkeypatch.setattr(near, "MEETING_SETS", 2)
    monkeypatch.setattr(near, "BANDS", 1)  # most links are left to the matrix
    rows = made_up(seed)
    got = near.near_duplicates(spark.createDataFrame(rows, DOC), size=4, percent=85).collect()
    assert len(got) == len(rows)
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    ids = [i for i in sets if i is not None]
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(ids, pairs)
    assert len(set(root.values())) < len(ids) - 10
    for row in got:
        assert row.component_id == root.get(row.doc_id)
        assert row.doc_id is None or row.n_shingles == len(sets[row.doc_id])


def test_counting_shingles_leaves_no_shuffle_files(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), k -> id * 60 + k)) AS text")
    folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))
    shuffled = lambda: {path: os.path.getsize(path) for path in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}
    before = shuffled()
    assert len(near.frequent_shingles(docs, 4, 85)) == 0
    assert sum(size for path, size in shuffled().items() if path not in before) < 10_000


@pytest.mark.parametrize("common, block", [(10_000, 20_000), (4, 5)])
def test_remove_repeats(spark, monkeypatch, common, block):
    monkeypatch.setattr(repeated_passages, "COMMON_MARK", common)
    monkeypatch.setattr(repeated_passages, "BLOCK_SEGMENTS", block)
    rows = made_up(3)
    got = remove_repeats(spark.createDataFrame(rows, DOC)).collect()
    assert len(got) == len(rows)
    words = {r[0]: (r[1] or "").encode().split() for r in rows if r[0] is not None}
    runs = {i: {tuple(w[k:k + 13]) for k in range(len(w) - 12)} for i, w in words.items()}
    removed = 0
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        own, gone = words[row.doc_id], set()
        earlier = set().union(*(r for i, r in runs.items() if i < row.doc_id))
        for k in range(len(own) - 12):
            if tuple(own[k:k + 13]) in earlier:
                gone.update(range(k, k + 13))
        removed += len(gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    assert removed > 100


def test_spans_from_several_documents(spark):
    word = lambda a, b: [f"w{k}" for k in range(a, b)]
    texts = [(1, word(0, 50)), (2, word(30, 90)), (3, word(10, 80) + ["new"] + word(60, 75) + word(0, 12)), (3, ["x"] + word(0, 13))]
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in texts], "doc_id long, text string")
    got = sorted((r.doc_id, *zip(r.begins, r.ends)) for r in find_repeats(rows).collect())
    # the third text follows the first document to its end, goes on with the second, and later comes back to it
    assert got == [(2, (0, 20)), (3, (0, 70), (71, 86)), (3, (1, 14))]
    kept = {r.kept for r in remove_repeats(rows).where("doc_id = 3").collect()}
    assert kept == {" ".join(["new"] + word(0, 12)), "x"}


def test_components(spark):
    random.seed(4)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 450)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    root = components({n for p in pairs for n in p}, pairs)
    assert got == {n: root[n] for a, b in pairs if a != b for n in (a, b)}


def test_no_documents(spark):
    none = spark.createDataFrame([], DOC)
    assert near.near_duplicates(none).count() == remove_repeats(none).count() == 0
