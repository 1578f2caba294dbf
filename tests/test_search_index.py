"""The stored search index against exact search over all points; listing texts are made up."""

import random
import uuid

import pytest
from pyspark.sql import functions as F
from flagstone.operators.encoders import HashedTokenEncoder, embed_column
from flagstone.operators.search_index import SearchIndex

POINT = "point_id string, lp_listing_id string, text string"


@pytest.fixture(scope="module")
def listings():
    rng = random.Random(4)
    topics = [[f"t{topic}w{k}" for k in range(12)] for topic in range(12)]
    texts = [" ".join(rng.sample(topics[k % 12], 6)) for k in range(400)]
    return [(f"p{k:04d}", f"L{k}" if k % 9 else None, texts[k // 2]) for k in range(400)]


def counting_encoder(spark):
    """The default encoder, and a counter of the texts it has embedded."""
    calls = spark.sparkContext.accumulator(0)

    def make():
        encoder = HashedTokenEncoder(dim=64)
        encode = encoder.encode
        encoder.encode = lambda texts: (calls.add(len(texts)), encode(texts))[1]
        return encoder
    return make, calls


def queries(spark, texts, k=4):
    rows = spark.createDataFrame([(f"q{i}", text, k) for i, text in enumerate(texts)], "qid string, text string, k int")
    return rows.withColumn("vector", embed_column(F.col("text"), lambda: HashedTokenEncoder(dim=64)))


def test_search_reads_few_clusters(spark, listings, tmp_path):
    index = SearchIndex(spark, f"points_{uuid.uuid4().hex}", str(tmp_path), lambda: HashedTokenEncoder(dim=64))
    index.update(spark.createDataFrame(listings, POINT))
    asked = queries(spark, [listings[10][2]], k=1).withColumn("least", F.lit(1.0)).select("qid", "vector", "k", "least")
    first = [r.cluster for r in index.to_read(asked, first=True).collect()]
    more = [r.cluster for r in index.to_read(asked, first=False).collect()]
    clusters = spark.table(index.clusters_table).count()
    assert len(first) == 1 and len(first + more) <= clusters / 3
    plan = index.points_in(first)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cluster" in plan and f"= {first[0]})" in plan
    assert len(index.points_in(first).select(F.input_file_name()).distinct().collect()) < clusters
