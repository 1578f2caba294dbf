"""A stored vector index whose searches read only the clusters they need.

Points lie in a table partitioned by cluster.  Beside it, a small table holds
each cluster's centre and its reach, the largest angle between the centre and a
point.  A query's angle to the centre, less the reach, bounds how similar any
point of the cluster can be.  A search therefore reads each query's nearest
cluster first, and then only clusters that may hold something better than what
was found, so its results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators.encoders import HashedTokenEncoder, embed_distinct
from flagstone.operators.vector_search import CANDIDATE_SCHEMA, local_top_k, merge_candidates
from flagstone.sources.tables import materialize, overwrite_table, replace_keys, write_table

#: Clusters are fitted on about this many points; every point is indexed.
SAMPLE_POINTS = 100_000
#: Bounds the centres that are sent to the tasks.
MOST_CLUSTERS = 1_024
POINTS_PER_BLOCK = 50_000
QUERIES_PER_BLOCK = 4_096
#: More than rounding may change a cosine or an angle.
SLACK = 1e-6
POINT_COLUMNS = ("point_id", "lp_listing_id", "text", "vector", "cluster")


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length == 0, 1, length)


class SearchIndex:
    """The index in catalog tables ``table`` (points) and ``table``_clusters, with files below ``path``.

    Points have ``point_id, lp_listing_id, text``; their vectors come from one
    encoder, which also has to embed the queries.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, encoder_factory: Callable[[], object] = HashedTokenEncoder):
        self.spark, self.table, self.path, self.encoder_factory = spark, table, path, encoder_factory
        self.clusters_table = f"{table}_clusters"

    def update(self, points: DataFrame) -> int:
        """Make the index hold exactly ``points`` (one row per point_id) and return how many were new or changed.

        Only texts of new and changed points are embedded, and only clusters
        with a change are rewritten.  The clusters are fitted by the first
        update; an index that has grown much since then is better built anew.
        """
        points = materialize(points.select("point_id", "lp_listing_id", "text"))
        if not self.spark.catalog.tableExists(self.table):
            return self._create(points)
        stored = self.spark.table(self.table)
        same = [points[c].eqNullSafe(stored[c]) for c in points.columns]
        changed = materialize(points.join(stored, same, "left_anti"))
        gone = materialize(stored.select("point_id").join(points, "point_id", "left_anti"))
        count = changed.count()
        if count == 0 and gone.isEmpty():
            return 0
        rows, centres = self._embedded(changed), self._centres()
        assigned = materialize(self._assigned(rows, centres))
        # a reach that is too large is harmless, so it goes first
        self._write_clusters(centres, assigned)
        replace_keys(self.table, changed.select("point_id").unionByName(gone), assigned.select(*POINT_COLUMNS), ["point_id"])
        return count

    def _create(self, points: DataFrame) -> int:
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector
        rows = materialize(self._embedded(points))
        count = rows.count()
        if count == 0:
            return 0
        sample = rows.where((F.pmod(F.xxhash64("point_id"), F.lit(count)) < SAMPLE_POINTS) & F.exists("vector", lambda x: x != 0)).select(
            array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
        clusters = min(MOST_CLUSTERS, round(math.sqrt(count)))
        if clusters > 1:
            model = KMeans(k=clusters, seed=7, distanceMeasure="cosine", maxIter=10).fit(sample)
            centres = np.stack(model.clusterCenters())
        else:
            centres = _unit(rows.limit(1).toPandas()["vector"])
        table = pd.DataFrame({"cluster": range(len(centres)), "centre": list(centres), "reach": 0.0})
        assigned = materialize(self._assigned(rows, table))
        self._write_clusters(table, assigned)
        write_table(assigned.select(*POINT_COLUMNS), self.table, f"{self.path}/points", ["cluster"], mode="overwrite")
        return count

    def _embedded(self, points: DataFrame) -> DataFrame:
        return points.join(embed_distinct(points, "text", self.encoder_factory), "text")

    def _centres(self) -> pd.DataFrame:
        """``cluster, centre, reach`` of all clusters, at most MOST_CLUSTERS rows."""
        return self.spark.table(self.clusters_table).toPandas().sort_values("cluster", ignore_index=True)

    def _assigned(self, rows: DataFrame, clusters: pd.DataFrame) -> DataFrame:
        """The rows with their nearest ``cluster`` and the ``angle`` to its centre."""
        centres = _unit(clusters["centre"])

        @F.pandas_udf("cluster int, angle double")
        def nearest(vectors: pd.Series) -> pd.DataFrame:
            cosine = _unit(vectors) @ centres.T
            best = cosine.argmax(axis=1)
            return pd.DataFrame({"cluster": best, "angle": np.arccos(np.clip(cosine[np.arange(len(best)), best], -1, 1))})

        return rows.withColumn("_near", nearest("vector")).select("point_id", "lp_listing_id", "text", "vector", "_near.*")

    def _write_clusters(self, clusters: pd.DataFrame, assigned: DataFrame) -> None:
        """Store the clusters, each reaching as far as the given points need."""
        reach = {row.cluster: row.reach for row in assigned.groupBy("cluster").agg(F.max("angle").alias("reach")).collect()}
        rows = [(int(c), [float(x) for x in centre], max(float(old), reach.get(c, 0.0)))
                for c, centre, old in zip(clusters["cluster"], clusters["centre"], clusters["reach"])]
        overwrite_table(self.spark.createDataFrame(rows, "cluster int, centre array<double>, reach double"),
                        self.clusters_table, path=f"{self.path}/clusters")

    def to_read(self, queries: DataFrame, first: bool) -> DataFrame:
        """The queries with each ``cluster`` they need: the nearest, or all others that may hold a cosine of ``least``."""
        clusters = self._centres()
        centres, reach = _unit(clusters["centre"]), clusters["reach"].to_numpy()

        def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                cosine = _unit(batch["vector"]) @ centres.T
                nearest = cosine.argmax(axis=1)[:, None] == np.arange(len(centres))
                best = np.cos(np.maximum(np.arccos(np.clip(cosine, -1, 1)) - reach, 0))
                row, cluster = np.nonzero(nearest if first else ~nearest & (best >= batch["least"].to_numpy()[:, None] - SLACK))
                yield batch.iloc[row].assign(cluster=cluster)

        return queries.mapInPandas(needed, "qid string, vector array<float>, k int, least double, cluster int")

    def points(self) -> DataFrame:
        """All points; none if the index was never filled."""
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "point_id string, lp_listing_id string, text string, vector array<float>, cluster int")
        return self.spark.table(self.table)

    def points_in(self, clusters: list[int]) -> DataFrame:
        """The points of some clusters; only their partitions are read."""
        return self.spark.table(self.table).where(F.col("cluster").isin(clusters))

    def search(self, queries: DataFrame) -> DataFrame:
        """The ``k`` points with the largest cosine to each query: ``qid, rank, pid, score``; equal scores go by id.

        ``queries`` has ``qid`` (string), ``vector`` and ``k``.  Queries with
        a null or all-zero vector or a ``k`` below 1 find nothing, nor does a
        search of an index without points.
        """
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "qid string, rank int, pid string, score double")
        queries = materialize(queries.where((F.col("k") > 0) & F.exists("vector", lambda x: x != 0)).select(
            "qid", "vector", F.col("k").cast("int"), F.lit(-1.0).alias("least")))
        near = materialize(self._scored(self.to_read(queries, first=True)))
        kth = merge_candidates(near, queries.select("qid", "k")).join(queries.select("qid", "k"), "qid").where(
            F.col("rank") == F.col("k")).select("qid", F.col("score").alias("_kth"))
        further = queries.join(kth, "qid", "left").withColumn("least", F.coalesce("_kth", "least")).drop("_kth")
        return merge_candidates(near.unionByName(self._scored(self.to_read(further, first=False))), queries.select("qid", "k"))

    def _scored(self, asked: DataFrame) -> DataFrame:
        """Each query's best points within each block of the clusters it names."""
        asked = materialize(asked)
        points = self.points_in([row.cluster for row in asked.select("cluster").distinct().collect()])
        parts = 1 + asked.count() // QUERIES_PER_BLOCK
        sizes = points.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / POINTS_PER_BLOCK).cast("int").alias("blocks"))
        sizes = F.broadcast(materialize(sizes))  # a row per cluster
        keys = ["cluster", "block", "part"]
        asked = asked.join(sizes, "cluster").select(
            "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("qid"), F.lit(parts)).cast("int").alias("part"), "qid", F.col("vector").alias("qvector"), "k")
        points = points.join(sizes, "cluster").select(
            "cluster", F.pmod(F.xxhash64("point_id"), F.col("blocks")).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("point_id").alias("pid"), F.col("vector").alias("pvector"))

        def score(_, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            return local_top_k(queries, block, False)

        return asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInPandas(score, CANDIDATE_SCHEMA)
