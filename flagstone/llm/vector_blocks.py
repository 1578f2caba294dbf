"""Vectors stored in blocks of bounded size, each of which meets parts of the queries in tasks of its own."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table

BLOCK_VECTORS = 4096
#: Most queries that meet a block in one task.
PART_QUERIES = 4096
#: Vectors and queries that a task compares at a time.
CHUNK, QUERIES = 512, 256


def finite_vector(vector: Column) -> Column:
    """True if a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def blocks_for(rows: Column) -> Column:
    """How many blocks ``rows`` rows need."""
    return F.ceil(rows / BLOCK_VECTORS).cast("int")


def store_blocks(rows: DataFrame, keys: list[str], pack: Callable[[pd.DataFrame], object]) -> DataFrame:
    """One stored row per value of the integer columns ``keys``, with what ``pack`` makes of its rows, sorted by vec_id."""
    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, pickle.dumps(pack(group.sort_values("vec_id")))]], columns=[*keys, "block"])

    columns = ", ".join(f"{key} int" for key in keys)
    return store_table(rows.groupBy(*keys).applyInPandas(packed, f"{columns}, block binary"), "vector-blocks")


def search_blocks(asked: DataFrame, query: str, queries: int, blocks: DataFrame, keys: list[str],
                  search: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str) -> DataFrame:
    """What ``search`` finds for the queries in the blocks they name.

    ``asked`` has a row for each of ``queries`` queries and each of its
    blocks.  Queries are dealt to parts by column ``query``, so a task holds
    one block and a bounded part of the queries.
    """
    parts = 1 + queries // PART_QUERIES
    both = [*keys, "part"]

    def found(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        names = [column.split()[0] for column in schema.split(", ")]
        if not len(part) or not len(block):
            return pd.DataFrame(columns=names)
        data = pickle.loads(block["block"].iloc[0])
        return pd.concat([search(part.iloc[at:at + QUERIES], data) for at in range(0, len(part), QUERIES)])[names]

    asked = asked.withColumn("part", F.pmod(F.xxhash64(query), F.lit(parts)).cast("int"))
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return asked.groupBy(*both).cogroup(blocks.groupBy(*both)).applyInPandas(found, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def products(a: np.ndarray, b: np.ndarray, open_pairs: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, worked out for the open pairs at least."""
    if np.count_nonzero(open_pairs) * 8 > open_pairs.size:
        return a @ b.T
    row, column = np.nonzero(open_pairs)
    out = np.zeros(open_pairs.shape)
    out[row, column] = np.einsum("ij,ij->i", a[row], b[column])
    return out


def leading(score: np.ndarray, open_pairs: np.ndarray, most: int, slack: float | np.ndarray = 0) -> np.ndarray:
    """The open pairs that may be among the ``most`` best of their row, given scores that are right within ``slack``."""
    if score.shape[1] <= most:
        return open_pairs
    cut = np.partition(np.where(open_pairs, score, -np.inf), -most, axis=1)[:, -most, None]
    return open_pairs & (score >= cut - slack)


class Best:
    """The best ``most`` vectors of each query so far; equal scores go by the smaller vec_id."""

    def __init__(self, least: np.ndarray, most: int, dtype: type):
        self.most = most
        self.query, self.ids, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype)
        #: For each query, the score that a further vector must reach.
        self.least = least.copy()

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        count = np.bincount(query, minlength=len(self.least))
        place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        order = order[place < self.most]
        self.query, self.ids, self.score = query[order], ids[order], score[order]
        full = count >= self.most
        last = np.cumsum(np.minimum(count, self.most)) - 1
        self.least[full] = self.score[last[full]]
