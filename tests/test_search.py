"""Top-k vector search against numpy brute force, vector checks and the encoder."""

import tracemalloc

import numpy as np
import pandas as pd

import oracle
from flagstone.operators import encoders
from flagstone.operators.encoders import HashedTokenEncoder


def brute_force(queries, points, exclude_self=False):
    out = {}
    for qid, qv, k in queries:
        q = np.asarray(qv, dtype=np.float64)
        if qv is None or len(qv) == 0 or not q.any() or k <= 0:
            continue
        scored = []
        for pid, pv in points:
            if pv is None or len(pv) != len(qv) or not np.asarray(pv).any() or (exclude_self and pid == qid):
                continue
            p = np.asarray(pv, dtype=np.float64)
            scored.append((-(q @ p) / (np.linalg.norm(q) * np.linalg.norm(p)), pid))
        scored.sort()
        out[qid] = [(pid, -s) for s, pid in scored[:k]]
    return out


def test_encoder_is_deterministic_and_finite():
    enc = HashedTokenEncoder(dim=64)
    a = enc.encode(["Doorman, Gym", "", "doorman gym", None])
    b = HashedTokenEncoder(dim=64).encode(["Doorman, Gym", "", "doorman gym", None])
    assert a.shape == (4, 64) and np.isfinite(a).all()
    assert np.allclose(a, b) and np.allclose(a[0], a[2])
    assert (np.linalg.norm(a, axis=1) > 0.99).all()


def test_encoder_hashes_each_word_once(monkeypatch):
    hashed, digest = [], encoders.xxhash.xxh64_intdigest
    monkeypatch.setattr(encoders.xxhash, "xxh64_intdigest", lambda token, seed: (hashed.append(token), digest(token, seed=seed))[1])
    vectors = HashedTokenEncoder(dim=64).encode(["Doorman, gym", "gym gym", None])
    assert sorted(hashed) == ["\x00", "doorman", "gym"]
    assert [round(float((v * v).sum()), 5) for v in vectors] == [1, 1, 1]
