"""Hard negatives and nearest vectors against full comparisons; the vectors are made up, with copies and groups."""

import numpy as np
import pytest

from flagstone.llm import hard_negatives, nearest_vectors, queries, vector_blocks

ROW = "vec_id long, label int, embedding array<float>, size int, anchor_id string"
NAN = float("nan")


def made_up(n=1500, size=24, seed=2):
    """Vectors of different length and direction; a tenth are copies of one, some are close to others."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(n, size)) * random.choice([0.2, 0.3, 1], size=(n, 1)) / 5
    vectors[::10] = vectors[0]
    for k in range(1, n, 7):
        vectors[k] = vectors[random.integers(n)] + random.normal(size=size) / 50
    return vectors.astype(np.float32)


def odd_rows(size=24):
    """Rows that take no part, save for the last two: one of another length, one given twice."""
    one = [1.0] * size
    return [(5000, 1, None), (5001, 1, [NAN] * size), (5002, 1, [None] + one[1:]), (None, 1, one), (5003, 1, []),
            (5100, 1, [float("inf")] * size), (5200, 1, [1.0, 2.0]), (20, 1, one)]


def frame(spark, vectors, more=()):
    rows = [(k, k % 4, v.tolist()) for k, v in enumerate(vectors)]
    return spark.createDataFrame([(*row, 1, "x") for row in [*rows, *more]], ROW)


def negatives(vectors, labels, ids):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    rows = []
    for i in np.flatnonzero(ids % 100 == 0):
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        same = [j for j in order if labels[j] == labels[i] and j != i][:5]
        for p in same:
            far = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            rows += [(ids[i], ids[p], k, ids[j], score[p], score[j]) for k, j in enumerate(far, 1)]
    return sorted(tuple(map(int, row)) for row in rows)


@pytest.mark.parametrize("block", [4096, 150])
def test_hard_negatives(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_blocks, "PART_QUERIES", block // 15)
    vectors = made_up()
    more = [*odd_rows()[:-1], (5300, None, [1.0] * 24)]
    frame(spark, vectors, more).write.parquet(str(tmp_path / "embeddings.parquet"))
    ids = np.arange(len(vectors))
    labels = ids % 4 + (ids % 7 == 0)
    got = queries.mined_negatives(spark, str(tmp_path))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == negatives(vectors, labels, ids)


def test_bounds_hold():
    random = np.random.default_rng(0)
    a, b = random.normal(size=(40, 37)), random.normal(size=(60, 37)) + 0.5
    true = a @ b.T
    for pair in zip(hard_negatives.summaries(a), hard_negatives.summaries(b)):
        (mean_a, apart_a), (mean_b, apart_b) = pair
        assert (np.abs(true - mean_a @ mean_b.T) <= apart_a @ apart_b.T + 1e-9).all()


@pytest.mark.parametrize("block", [4096, 100])
def test_nearest_vectors(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", block)
    monkeypatch.setattr(nearest_vectors, "AUDITED", 40)
    vectors = made_up()
    frame(spark, vectors, [*odd_rows(), (5004, 1, [0.0] * 24)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.nearest_embeddings(spark, str(tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    rows = {}
    for row in sorted(map(tuple, got.collect())):
        rows.setdefault(row[0], []).append(row[1:])
    vectors = vectors.astype(np.float64)
    vectors[20] = min(vectors[20].tolist(), [1.0] * 24)
    found = total = 0
    assert set(rows) == set(range(0, len(vectors), 20))  # the only other vector of its length is the query 5200 itself
    for query, hits in rows.items():
        score = vectors @ vectors[query]
        assert [rank for rank, _, _ in hits] == list(range(1, 21))
        assert all(vec != query and abs(s - score[vec]) < 1e-12 for _, vec, s in hits)
        assert [(-s, vec) for _, vec, s in hits] == sorted((-s, vec) for _, vec, s in hits)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(vectors)), -score))[:20]
        found, total = found + len({vec for _, vec, _ in hits} & set(best.tolist())), total + 20
    assert found >= 0.93 * total


@pytest.mark.parametrize("query", [queries.mined_negatives, queries.nearest_embeddings])
def test_no_vectors(spark, tmp_path, query):
    frame(spark, [], []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert query(spark, str(tmp_path)).count() == 0
