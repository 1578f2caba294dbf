"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Vectors of a label are dealt to shards of bounded size.  Each shard gets a
hierarchical graph, and every vector of the label is looked up in every shard.
A sample of the look-ups is checked against a full scan of the shard; the beam
is widened until the check passes.  Where too few look-ups have links to check,
the shard is scanned in full.  Only pairs whose cosine in double
precision reaches the threshold are links.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.components import connected_components, roots
from flagstone.llm.shared import store_table

SHARD_VECTORS = 4096
LOOKUP_VECTORS = 8192
NEIGHBOURS = 16
BUILD_BEAM = 48
BLOCK = 512
RECALL = 0.99
AUDITED = 64


def apart(near: np.ndarray, score: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours of each row of candidates (-1: none), best first, in different directions.

    A candidate that is nearer to a chosen neighbour than to the point itself
    only fills places that stay free.
    """
    order = np.argsort(-score, axis=1, kind="stable")
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    among = np.einsum("qid,qjd->qij", vectors[near], vectors[near], optimize=True)
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        hidden = (chosen & (among[:, k] > score[:, k, None])).any(axis=1)
        chosen[:, k] = ~hidden & (chosen.sum(axis=1) < most) & (near[:, k] >= 0)
    rank = np.argsort(~chosen * 2 + (near < 0), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, rank, 1)


@dataclass
class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    ``levels[k]`` has a row of neighbours for every point, -1 where there is
    none; the points of level k are those with ``height >= k``.
    """

    vectors: np.ndarray
    height: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 1) -> Graph:
        n = len(vectors)
        height = (-np.log(np.random.default_rng(seed).random(n)) / np.log(NEIGHBOURS)).astype(int)
        order = np.argsort(-height, kind="stable")
        vectors, height = vectors[order], height[order]  # the highest point comes first and is the entry
        levels = [np.full((n, NEIGHBOURS * (2 if k == 0 else 1)), -1) for k in range(height[0] + 1)] if n else []
        graph, done = cls(vectors, height, levels), 1
        while done < n:
            new = np.arange(done, min(n, done + min(done, BLOCK)))
            graph._add(new)
            done = new[-1] + 1
        graph.order = order
        return graph

    def _add(self, new: np.ndarray) -> None:
        """Link points to their neighbours among the earlier ones and each other."""
        start = np.zeros(len(new), int)
        for level in reversed(range(len(self.levels))):
            seen = self.search(self.vectors[new], level, start, BUILD_BEAM if self.height[new[-1:]][0] >= level
                               or (self.height[new] >= level).any() else 1, np.inf, new[0])
            start = seen.argmax(axis=1)
            here = self.height[new] >= level
            if not here.any():
                continue
            own = new[here]
            mutual = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(mutual, -np.inf)
            score = np.hstack((seen[here], mutual))
            ids = np.concatenate((np.arange(new[0]), own))
            best = np.argpartition(-score, min(BUILD_BEAM, score.shape[1] - 1), axis=1)[:, :BUILD_BEAM]
            value = np.take_along_axis(score, best, 1)
            table = self.levels[level]
            near = apart(np.where(np.isfinite(value), ids[best], -1), value, self.vectors, NEIGHBOURS)
            table[own, :near.shape[1]] = near
            self._link_back(table, np.repeat(own, near.shape[1]), near.ravel())

    def _link_back(self, table: np.ndarray, points: np.ndarray, targets: np.ndarray) -> None:
        """Add each point to its target's neighbours; where there are too many, choose again."""
        points, targets = points[targets >= 0], targets[targets >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[points], self.vectors[targets]), targets))
        points, targets = points[order], targets[order]
        changed, first, count = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, count)
        fits = place < BUILD_BEAM
        fresh = np.full((len(changed), BUILD_BEAM), -1)
        fresh[np.repeat(np.arange(len(changed)), count)[fits], place[fits]] = points[fits]
        fresh[(fresh[:, :, None] == table[changed][:, None, :]).any(axis=2)] = -1
        both = np.hstack((table[changed], fresh))
        score = np.where(both >= 0, np.einsum("qd,qjd->qj", self.vectors[changed], self.vectors[both]), -np.inf)
        table[changed] = apart(both, score, self.vectors, table.shape[1])

    def search(self, queries: np.ndarray, level: int, start: np.ndarray, beam: int, least: float, n: int) -> np.ndarray:
        """Cosine of each query with the points it came across, -inf elsewhere.

        All queries go on at once: each opens its best unopened point until
        ``beam`` are open and no unopened one has a cosine of ``least``.
        """
        seen = np.full((len(queries), n), -np.inf)
        rows = np.arange(len(queries))
        seen[rows, start] = np.einsum("ij,ij->i", queries, self.vectors[start])
        closed, opened, active = seen.copy(), 0, rows
        while len(active):
            best = closed[active].argmax(axis=1)
            value = closed[active, best]
            go = np.isfinite(value) & ((opened < beam) | (value >= least))
            active, best = active[go], best[go]
            closed[active, best] = -np.inf
            near = self.levels[level][best]
            row, column = np.nonzero(near >= 0)
            point, query = near[row, column], active[row]
            fresh = np.isneginf(seen[query, point])
            point, query = point[fresh], query[fresh]
            seen[query, point] = closed[query, point] = np.einsum("ij,ij->i", queries[query], self.vectors[point])
            opened += 1
        return seen

    def within(self, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Which points each query finds with a cosine of ``least`` or more."""
        start = np.zeros(len(queries), int)
        for level in reversed(range(1, len(self.levels))):
            start = self.search(queries, level, start, 2, np.inf, len(self.vectors)).argmax(axis=1)
        return self.search(queries, 0, start, beam, least, len(self.vectors)) >= least


def audited(graph: Graph, queries: np.ndarray, least: float, own: np.ndarray) -> int:
    """The beam with which look-ups find nearly all that a full scan finds; 0: use the full scan.

    ``own`` has each query's place in the graph, -1 if it isn't there.
    Look-ups are drawn until AUDITED of them have a few links to other points,
    which are the hardest to find; where fewer exist, nothing vouches for the
    graph.  Every look-up weighs the same, and those with few and with many
    links must pass on their own, so that dense groups can't hide lost pairs.
    """
    order, drawn, links, few = np.random.default_rng(1).permutation(len(queries)), [], [], 0
    for at in range(0, len(order), BLOCK):
        block = order[at:at + BLOCK]
        true = queries[block] @ graph.vectors.T >= least
        true[np.flatnonzero(own[block] >= 0), own[block][own[block] >= 0]] = False
        count = true.sum(axis=1)
        drawn.append(block[count > 0])
        links.append(true[count > 0])
        few += np.count_nonzero((count > 0) & (count <= NEIGHBOURS))
        if few >= AUDITED:
            break
    else:
        return 0
    sample, true = queries[np.concatenate(drawn)], np.concatenate(links)
    count = true.sum(axis=1)
    beam = 16
    while beam < len(graph.vectors):
        recall = (graph.within(sample, least, beam) & true).sum(axis=1) / count
        if all(recall[part].mean() >= RECALL for part in (count <= NEIGHBOURS, count > NEIGHBOURS) if part.any()):
            return beam
        beam *= 2
    return 0


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector.

    Vectors with equal labels are linked if their cosine is at least
    ``least``.  Null, empty or zero vectors, those with null or non-finite
    components, and those without a label are linked with nothing, nor are
    vectors of different length.  ``component_id`` is the smallest vec_id
    reachable by links, itself included; rows without a vec_id stay with null.
    Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists(
        "embedding", lambda x: x != 0)
    good = rows.where(usable).withColumn("label", F.struct("label", F.size("embedding").alias("size")))
    # equal vectors are one point that counts several times
    first = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))
    points = store_table(first, "points")
    sizes = points.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    points = points.join(sizes, "label")
    shard = F.pmod(F.xxhash64("point"), F.ceil(F.col("n") / SHARD_VECTORS)).cast("int")
    part = F.pmod(F.xxhash64("point", F.lit(1)), F.ceil(F.col("n") / LOOKUP_VECTORS)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point")
        graph = Graph.build(unit(rows["embedding"]))
        ids = rows[["point", "copies"]].to_numpy()[graph.order]
        return pd.DataFrame({"name": rows["name"].iloc[:1], "shard": rows["shard"].iloc[:1], "parts": rows["parts"].iloc[:1],
                             "graph": [pickle.dumps((graph.vectors, graph.height, graph.levels, ids))]})

    name = F.to_json("label").alias("name")
    graphs = store_table(
        points.select(name, shard.alias("shard"), F.ceil(F.col("n") / LOOKUP_VECTORS).cast("int").alias("parts"),
                      "point", "copies", "embedding").groupBy("name", "shard").applyInPandas(
            build, "name string, shard int, parts int, graph binary"), "graphs")

    def look_up(asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        columns = ["a", "b", "links"]
        if not len(asked) or not len(graph):
            return pd.DataFrame(columns=columns)
        *parts, ids = pickle.loads(graph["graph"].iloc[0])
        graph, queries, own = Graph(*parts), unit(asked["embedding"]), asked["point"].to_numpy()
        order = np.argsort(ids[:, 0])
        at = order[np.minimum(np.searchsorted(ids[:, 0], own, sorter=order), len(ids) - 1)]
        beam = audited(graph, queries, least, np.where(ids[at, 0] == own, at, -1))
        pairs, found = [], np.zeros(len(own), np.int64)
        for at in range(0, len(own), BLOCK):
            block = slice(at, at + BLOCK)
            hits = graph.within(queries[block], least, beam) if beam else queries[block] @ graph.vectors.T >= least
            hits &= ids[:, 0] != own[block, None]
            found[block] = hits @ ids[:, 1]
            a, b = np.nonzero(hits)
            pairs.append(np.stack((a + at, b)))
        a, b = np.concatenate(pairs, axis=1)
        nodes, place = np.unique(np.concatenate((own[a], ids[b, 0])), return_inverse=True)
        root = nodes[roots(len(nodes), place[:len(a)], place[len(a):])] if len(nodes) else nodes
        # a link for each node to its root keeps what is connected, without listing all pairs
        links = pd.DataFrame({"a": nodes, "b": root, "links": 0})
        counts = pd.DataFrame({"a": own, "b": own, "links": found})
        return pd.concat([links, counts[counts["links"] > 0]])[columns]

    asked = points.select(name, F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / SHARD_VECTORS).cast("int") - 1)).alias("shard"),
                          part.alias("part"), "point", "embedding")
    spread = graphs.select("name", "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "graph")
    found = store_table(asked.groupBy("name", "shard", "part").cogroup(spread.groupBy("name", "shard", "part")).applyInPandas(
        look_up, "a long, b long, links long"), "vector-links")

    links = found.groupBy(F.col("a").alias("point")).agg(F.sum("links").alias("links"))
    component = connected_components(found.select("a", "b")).withColumnRenamed("node", "point")
    judged = first.select("point", "copies").join(links, "point", "left").join(component, "point", "left")
    same = good.join(first.select("label", "embedding", "point"), ["label", "embedding"]).select("vec_id", "point")
    linked = same.join(judged, "point").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "point").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
