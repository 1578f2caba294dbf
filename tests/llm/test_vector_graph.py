"""Vector links against a full comparison; the vectors are made up, with copies and dense groups."""

import numpy as np
import pytest

from flagstone.llm import vector_graph
from flagstone.llm.vector_graph import Graph, near_duplicate_vectors

ROW = "vec_id long, label int, embedding array<float>, point int, copies int"


def made_up(n, dense, seed=1):
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(n, 24))
    for k in range(dense):
        vectors[k] = vectors[n - 1] + random.normal(size=24) * 0.1
    for k in range(dense, dense + n // 5):
        vectors[k] = vectors[random.integers(n)] + random.normal(size=24) * random.choice([0, 0.1, 0.25])
    return vectors


def test_graph_finds_neighbours():
    vectors = made_up(2500, 400)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph.build(vectors)
    true = vectors[::5] @ graph.vectors.T >= 0.93
    found = graph.within(vectors[::5], 0.93, 32)
    assert not (found & ~true).any() and found.sum() >= 0.97 * true.sum()


@pytest.mark.parametrize("shard", [4096, 100])
def test_links(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_graph, "LOOKUP_VECTORS", shard * 2)
    vectors = made_up(700, 80).astype(np.float32)
    rows = [(k * 3 % 700, int(k % 5 == 0), [float(x) for x in v], 1, 1) for k, v in enumerate(vectors)]
    rows += [(1000, 1, None, 1, 1), (1001, 1, [0.0] * 24, 1, 1), (1002, None, rows[0][2], 1, 1), (1003, 1, [float("nan")] * 24, 1, 1),
             (1004, 1, [None] * 24, 1, 1), (1005, 1, [], 1, 1), (1006, 1, rows[0][2], 1, 1), (None, 1, rows[0][2], 1, 1),
             (1007, 1, [1.0, 2.0], 1, 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, ROW), 0.93).collect()}
    assert len(got) == len(rows) and got[None].n_links == 0 and got[None].component_id is None
    good = [r for r in rows if r[0] is not None and (r[0] < 1000 or r[0] == 1006)]
    unit = np.array([r[2] for r in good], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[1] for r in good])
    true = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    ids = np.array([r[0] for r in good])
    assert sum(got[i].n_links for i in ids) >= 0.99 * true.sum()
    assert all(got[i].n_links <= n for i, n in zip(ids, true.sum(axis=1)))
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(true, root, 10_000).min(axis=1))
    assert np.mean([got[i].component_id == r for i, r in zip(ids, root)]) >= 0.99
    assert all(r.n_links == 0 and r.kept for i, r in got.items() if i in range(1000, 1006) or i == 1007)


@pytest.mark.parametrize("pairs", [5, 300])
def test_lost_pairs_fail_the_audit(monkeypatch, pairs):
    """Look-ups that find a dense group, but not the pairs outside it, don't pass, be there few pairs or many."""
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 64))
    vectors[:400] = vectors[0] + random.normal(size=(400, 64)) * 0.1
    queries = np.concatenate((vectors[:400], vectors[400:400 + pairs] + random.normal(size=(pairs, 64)) * 0.1, random.normal(size=(2000, 64))))
    vectors, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, queries))
    graph = Graph.build(vectors)

    def only_dense(self, queries, least, beam):
        true = queries @ self.vectors.T >= least
        return true & (true.sum(axis=1, keepdims=True) > 100)

    monkeypatch.setattr(Graph, "within", only_dense)
    assert vector_graph.audited(graph, queries, 0.93, np.full(len(queries), -1)) == 0


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], ROW), 0.93).count() == 0
