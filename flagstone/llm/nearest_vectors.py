"""Approximate nearest neighbours: adaptive dimension scans of probed lists.

Vectors are dealt to the lists of their nearest centres and rotated at random,
so that any few components tell something of the whole.  A query looks through
the lists that promise most.  It takes the rotated components in column blocks,
and after each block tests whether the distance so far still allows a vector
among the best; most are given up after a few blocks.  What remains is scored
on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table
from flagstone.llm.vector_blocks import (BLOCK_VECTORS, CHUNK, Best, blocks_for, finite_vector, leading, matrix, products,
                                         search_blocks, store_blocks)

#: About how many vectors the centres are fitted on; all vectors are indexed.
SAMPLE = 20_000
#: Sampled vectors for each centre, at least.
PER_CENTRE = 40
#: Queries answered in full to find how many lists must be probed.
AUDITED = 200
#: Share of the true neighbours that the probed lists must hold.
RECALL = 0.95
#: Standard errors by which a distance must be too long for a vector to be given up.
DOUBT = 2.5
#: Rotated components looked at by each test.
COLUMNS = 16


def fit_centres(vectors: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """k-means centres of a sample."""
    centres = vectors[np.random.default_rng(1).permutation(len(vectors))[:count]]
    for _ in range(steps):
        own = nearest_centre(vectors, centres)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres = np.add.reduceat(vectors[order], first, axis=0) / np.diff(np.append(first, len(own)))[:, None]
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    length = np.einsum("ij,ij->i", centres, centres) / 2
    return np.concatenate([np.zeros(0, np.int64)] + [
        (vectors[at:at + CHUNK] @ centres.T - length).argmax(axis=1) for at in range(0, len(vectors), CHUNK)])


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for each size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def column_blocks(rotated: np.ndarray) -> tuple[range, list[np.ndarray]]:
    """Ends of the column blocks, and the squared length up to each end."""
    ends = range(min(COLUMNS, rotated.shape[1]), rotated.shape[1] + COLUMNS, COLUMNS)
    return ends, [np.einsum("ij,ij->i", rotated[:, :end], rotated[:, :end]) for end in ends]


def pack(rows: pd.DataFrame) -> tuple:
    vectors = matrix(rows["vector"])
    rotated = vectors @ rotation(vectors.shape[1])
    return rows["vec_id"].to_numpy(), vectors, rotated, column_blocks(rotated)[1]


def scan(most: int, doubt: float):
    """Search of a block for the vectors with the largest inner product with each query."""
    def search(asked: pd.DataFrame, block: tuple) -> pd.DataFrame:
        ids, vectors, rotated, lengths = block
        queries, own = matrix(asked["vector"]), asked["query_id"].to_numpy()
        turned = queries @ rotation(queries.shape[1])
        ends, own_lengths = column_blocks(turned)
        best = Best(asked["least"].to_numpy(), most, np.float64)
        for at in range(0, len(ids), CHUNK):
            here = slice(at, at + CHUNK)
            pairs, product, start = own[:, None] != ids[here], 0, 0
            both = own_lengths[-1][:, None] + lengths[-1][here]
            farthest = both - 2 * best.least[:, None]  # squared distance of a vector that is just good enough
            for end, a, b in zip(ends, own_lengths, lengths):
                product = product + products(turned[:, start:end], rotated[here, start:end], pairs)
                seen = min(end, turned.shape[1]) / turned.shape[1]
                allowed = (1 + doubt / math.sqrt(end)) ** 2 if seen < 1 else 1
                apart = a[:, None] + b[here] - 2 * product
                pairs &= apart <= farthest * seen * allowed + 1e-9 * both
                start = end
            row, column = np.nonzero(leading(product, pairs, most, 1e-9 * both))
            best.add(row, ids[here][column], (queries[row] * vectors[here][column]).sum(axis=1))
        return asked[["query_id", "list"]].iloc[best.query].assign(vec_id=best.ids, score=best.score)

    return search


def nearest_vectors(vectors: DataFrame, query: Column, most: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` best other vectors of each query by inner product.

    ``vectors`` has ``vec_id`` and ``vector``; ``query`` tells which rows are
    queries.  Equal scores go by the smaller vec_id.  Scores are exact, but a
    true neighbour may be missed: as many lists are probed as hold RECALL of
    the neighbours of some queries that are answered in full.

    Rows without a vec_id, null, empty or zero vectors, and those with null or
    non-finite components take no part.  A repeated vec_id counts once, with
    its smallest vector.  Vectors of different length don't meet.  Other
    columns are ignored.
    """
    vector = F.col("vector")
    rows = vectors.select("vec_id", vector.cast("array<double>").alias("vector"), query.alias("query")).where(
        F.col("vec_id").isNotNull() & finite_vector(vector) & F.exists(vector, lambda x: x != 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "query")).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("size"))
    rows = store_table(rows, "vectors")
    total = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(total, 1))) < SAMPLE).select(
        "size", F.col("vector").cast("array<float>")).toPandas()
    centres = {size: fit_centres(matrix(part["vector"]), min(
        math.ceil(total * len(part) / len(drawn) / BLOCK_VECTORS), 1 + len(part) // PER_CENTRE))
        for size, part in drawn.groupby("size")}

    def listed(batches):
        for batch in batches:
            number = pd.Series(0, batch.index)
            for size, part in batch.groupby("size"):
                if size in centres:
                    number[part.index] = nearest_centre(matrix(part["vector"]), centres[size])
            yield batch.assign(list=number)

    keys = ["size", "list", "number"]
    rows = store_table(rows.mapInPandas(listed, "vec_id long, vector array<double>, query boolean, size int, list int"), "listed-vectors")
    lists = rows.groupBy("size", "list").agg(blocks_for(F.count(F.lit(1))).alias("blocks"))  # small: a row per centre and length
    number = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("number")
    blocks = store_blocks(rows.join(F.broadcast(lists), ["size", "list"]).select(*keys[:2], number, "vec_id", "vector"), keys, pack)
    queries = rows.where("query").select("size", F.col("vec_id").alias("query_id"), "vector")
    count = queries.count()

    def probed(first: float, last: float):
        def lists_of(batches):
            for batch in batches:
                batch["list"] = [order[math.ceil(first * len(order)):math.ceil(last * len(order))] for order in promising(batch, centres)]
                yield batch
        return lists_of

    def search(queries: DataFrame, count: int, first: float, last: float, doubt: float = DOUBT) -> DataFrame:
        """The best vectors in a range of each query's lists whose score reaches ``least``."""
        asked = queries.mapInPandas(probed(first, last), "size int, query_id long, vector array<double>, least double, list array<int>")
        asked = asked.withColumn("list", F.explode("list")).join(F.broadcast(lists), ["size", "list"]).withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return ranked(search_blocks(asked, "query_id", count, blocks, keys, scan(most, doubt),
                                    "query_id long, list int, vec_id long, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anything = F.lit(float("-inf")).alias("least")
    audited = queries.where(F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(max(count, 1))) < AUDITED)
    true = search(audited.select("*", anything), AUDITED, 0, 1, float("inf")).join(queries, "query_id").select(
        "size", "query_id", "vector", "list").toPandas()
    places = [(list(order).index(own) + 1) / len(order) for order, own in zip(promising(true, centres), true["list"])]
    share = float(np.quantile(places, RECALL, method="higher")) if places else 1.0
    # what the first lists hold tells how good a vector of the others must be, so few need to be returned and compared
    begun = share / math.sqrt(1 + total / BLOCK_VECTORS)
    first = store_table(search(queries.select("*", anything), count, 0, begun), "first-neighbours")
    least = first.where(F.col("rank") == most).select("query_id", F.col("score").alias("least"))
    further = queries.join(least, "query_id", "left").select(*queries.columns, F.coalesce("least", anything).alias("least"))
    return ranked(first.drop("rank").unionByName(search(further, count, begun, share).drop("rank"))).select(
        "query_id", "rank", "vec_id", "score")


def promising(queries: pd.DataFrame, centres: dict[int, np.ndarray]) -> list[np.ndarray]:
    """The lists of each query's size, the one with the largest inner product first."""
    return [np.argsort(-(centres[size] @ vector), kind="stable") if size in centres else np.zeros(1, int)
            for size, vector in zip(queries["size"], queries["vector"])]
