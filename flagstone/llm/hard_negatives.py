"""Hard negatives for contrastive training, found behind bounds from segment summaries.

A vector is cut into segments, and each segment's mean and deviation are
stored.  For two vectors, the products of the means, plus or minus those of the
deviations, bound the inner product.  Pairs that can't count by these bounds are
left out, first by a few long segments and then by more and shorter ones; what
remains is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table
from flagstone.llm.vector_blocks import (CHUNK, Best, blocks_for, finite_vector, leading, matrix, products,
                                         search_blocks, store_blocks)

#: Components of a segment at each level.
SEGMENTS = (16, 4, 2)
#: Squared length from which sums of products may not be exact in double precision.
LONGEST = 2.0 ** 53


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of all segments at each level, both times the root of the segment's length."""
    out = []
    for size in SEGMENTS:
        starts = np.arange(0, vectors.shape[1], size)
        root = np.sqrt(np.diff(np.append(starts, vectors.shape[1])))
        mean = np.add.reduceat(vectors, starts, axis=1) / root ** 2
        apart = vectors - np.repeat(mean, (root ** 2).round().astype(int), axis=1)
        out.append((mean * root, np.sqrt(np.add.reduceat(apart ** 2, starts, axis=1))))
    return out


def within_bounds(a: list, b: list, open_pairs: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The open pairs whose inner product may lie from ``least`` to ``most``, by ever shorter segments."""
    for (mean_a, apart_a), (mean_b, apart_b) in zip(a, b):
        middle, reach = products(mean_a, mean_b, open_pairs), products(apart_a, apart_b, open_pairs)
        reach += 1e-9 * (1 + reach + np.abs(middle))  # for rounding
        open_pairs = open_pairs & (middle + reach >= least[:, None]) & (middle - reach <= most[:, None])
    return open_pairs


def pack(rows: pd.DataFrame) -> tuple:
    vectors = matrix(rows["vector"])
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, summaries(vectors)


def searched(same_label: bool, most: int, names: list[str]):
    """Search of a block for the ``most`` best vectors of each query with the same label, or with another.

    The queries' columns ``names`` are returned with what they find.
    """
    def search(asked: pd.DataFrame, block: tuple) -> pd.DataFrame:
        ids, labels, vectors, parts = block
        queries, own = matrix(asked["vector"]), asked["anchor_id"].to_numpy()
        summary = summaries(queries)
        low, high = asked["low"].to_numpy(np.float64), asked["high"].to_numpy(np.float64)
        codes = np.unique(np.concatenate((asked["label"].to_numpy(), labels)), return_inverse=True)[1]
        label, labels = codes[:len(asked)], codes[len(asked):]
        best = Best(low, most, np.int64)
        for at in range(0, len(ids), CHUNK):
            here = slice(at, at + CHUNK)
            pairs = ((label[:, None] == labels[here]) == same_label) & (own[:, None] != ids[here])
            pairs = within_bounds(summary, [(m[here], d[here]) for m, d in parts], pairs, best.least, high)
            score = products(queries, vectors[here], pairs)
            pairs &= (score >= low[:, None]) & (score <= high[:, None])
            row, column = np.nonzero(leading(score, pairs, most))
            best.add(row, ids[here][column], score[row, column].astype(np.int64))
        return asked[names].iloc[best.query].assign(found=best.ids, score=best.score)

    return search


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, whose components are
    whole numbers; ``anchor`` tells which rows are anchors.  The score of two
    vectors is their inner product, and equal scores go by the smaller vec_id.
    An anchor's positives are the best other vectors with its label.  The
    negatives of an anchor and a positive are the best vectors with another
    label whose score is ``least`` to ``most`` percent of the positive's; there
    are none where that is negative.

    Rows without vec_id, label or vector, those with null or non-finite
    components, and those of a squared length of 2^53 or more take no part.
    A repeated vec_id counts once, with its smallest label and vector.  Vectors
    of different length don't meet.  Other columns are ignored.
    """
    vector = F.col("vector").cast("array<double>")
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("vector"), anchor.alias("anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(F.col("vector")) & (F.size("vector") > 0))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST)
    rows = store_table(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("size")), "vectors")
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(F.broadcast(sizes), "size")  # one small row per length of vectors
    keys = ["size", "number"]
    number = F.pmod(F.xxhash64("vec_id"), blocks_for(F.col("n"))).cast("int")
    blocks = store_blocks(rows.select("size", number.alias("number"), "vec_id", "label", "vector"), keys, pack)
    everywhere = F.explode(F.sequence(F.lit(0), blocks_for(F.col("n")) - 1)).alias("number")
    anchors = rows.where("anchor").select("size", "n", F.col("vec_id").alias("anchor_id"), "label", "vector")
    count = anchors.count()

    def best(asked: DataFrame, same_label: bool, most: int, names: list[str]) -> DataFrame:
        found = search_blocks(asked, "anchor_id", count, blocks, keys, searched(same_label, most, names),
                              "".join(f"{name} long, " for name in names) + "found long, score long")
        first = Window.partitionBy(*names).orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)

    near = best(anchors.select("size", everywhere, "anchor_id", "label", "vector", F.lit(float("-inf")).alias("low"),
                               F.lit(float("inf")).alias("high")), True, positives, ["anchor_id"])
    near = store_table(near.select("anchor_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    far = best(anchors.join(near, "anchor_id").select(
        "size", everywhere, "anchor_id", "label", "vector", "positive_id", "positive_score",
        F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")), False, negatives,
        ["anchor_id", "positive_id", "positive_score"])
    return far.select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                      F.col("score").alias("negative_score"))
