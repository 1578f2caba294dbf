"""Removing re-deliveries from the change log."""

from pyspark.sql import functions as F

from flagstone.operators import versions as V


def test_only_copies_are_brought_together(spark, monkeypatch):
    ids = list(range(200)) + [3, 3, 77, None, None]
    log = spark.createDataFrame([(i, f"row {i}") for i in ids], "change_id long, city string").repartition(6) \
        .withColumn("place", F.spark_partition_id()).checkpoint(eager=True)
    once = V.drop_repeated_whole_rows(log).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.city for r in once) == sorted({f"row {i}" for i in ids})
    assert all(r.place == r.now for r in once if r.change_id not in (3, 77, None))
    monkeypatch.setattr(V, "REPEATED_BROADCAST_LIMIT", 2)
    assert sorted(r.city for r in V.drop_repeated_whole_rows(log).collect()) == sorted({f"row {i}" for i in ids})
