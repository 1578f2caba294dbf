"""File listing, size reports, copies and exports on a folder tree built here."""

import os

from pyspark.sql import functions as F

from flagstone.plans.storage import partition_sizes, size_totals
from flagstone.sources import objects as OB

TREE = {"p=1/a.bin": 3, "p=1/q=2/b.bin": 2, "p=2/empty.bin": 0, "p=2/_SUCCESS": 1, "p=2/.h": 1,
        "root.bin": 1}


def make_tree(root, files):
    for rel, size in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"x" * size)


def test_listing_and_size_report(spark, tmp_path):
    root = str(tmp_path / "table")
    make_tree(root, TREE)
    listed = {r.key: r.size_bytes for r in OB.list_files(spark, root).collect()}
    assert listed == TREE
    listing = OB.list_files(spark, root).select(F.lit("b").alias("bucket"),
                                                F.concat(F.lit("data/"), "key").alias("object_key"),
                                                "size_bytes")
    report = [tuple(r) for r in partition_sizes(listing, "b", "data/").collect()]
    assert [(p, n, b) for p, n, b, _ in report] == [("data/p=1/", 2, 5), ("data/p=2/", 3, 2)]
    totals = size_totals(partition_sizes(listing, "b", "data/")).first()
    assert tuple(totals)[:3] == (2, 5, 7)
    empty = size_totals(partition_sizes(listing, "b", "nothing/")).first()
    assert tuple(empty) == (0, 0, 0, 0.0)


def test_copy_statuses_and_rerun(spark, tmp_path):
    store, target = str(tmp_path / "store"), str(tmp_path / "target")
    make_tree(store, {"media/a/1.jpg": 4, "media/a/2 é.jpg": 2})
    inventory = spark.createDataFrame([("media", "a/1.jpg"), ("media", "a/2 é.jpg")],
                                      "bucket string, object_key string")
    manifest = spark.createDataFrame([(p,) for p in [
        "s3://media/a/1.jpg", "s3://media/a/1.jpg", "s3://media/a/2 é.jpg", "S3://media/a/1.jpg",
        "s3://media/a/3.jpg", "s3://media", "media/a/1.jpg", None, "s3://media/a/1.jpg "]],
        "source_path string")
    for _ in range(2):
        out = {r.source_path: (r.status, r.target_path) for r in
               OB.copy_objects(manifest, inventory, store, target, "s3://copy/").collect()}
        assert out["s3://media/a/1.jpg"] == ("copied", "s3://copy/a/1.jpg")
        assert out["s3://media/a/2 é.jpg"][0] == "copied"
        assert out["S3://media/a/1.jpg"] == ("invalid", None)
        assert out["s3://media/a/3.jpg"] == ("missing", None)
        assert out["s3://media"] == ("invalid", None)
        assert out["media/a/1.jpg"] == ("invalid", None)
        assert out["s3://media/a/1.jpg "] == ("missing", None)
        assert None not in out
    with open(os.path.join(target, "a", "1.jpg"), "rb") as f:
        assert f.read() == b"xxxx"
    with open(os.path.join(store, "media", "a", "1.jpg"), "wb") as f:
        f.write(b"yyyy")  # other bytes of the same size
    OB.copy_objects(manifest, inventory, store, target, "s3://copy/").collect()
    with open(os.path.join(target, "a", "1.jpg"), "rb") as f:
        assert f.read() == b"yyyy"


def test_put_objects(spark, tmp_path):
    store = str(tmp_path / "store")
    blobs = spark.createDataFrame([
        ("s3://m/x/a b.bin", bytearray(b"abc"), "image/png"), ("s3://m/x/empty", bytearray(b""), None),
        ("s3://m/x/none", None, "text/plain"), ("s3://m/x/twice", None, None),
        ("s3://m/x/twice", bytearray(b"zz"), "text/plain")],
        "path string, content binary, content_type string")
    out = {r.path: (r.written, r.size_bytes) for r in OB.put_objects(blobs, store).collect()}
    assert out == {"s3://m/x/a b.bin": (True, 3), "s3://m/x/empty": (True, 0),
                   "s3://m/x/none": (False, None), "s3://m/x/twice": (True, 2)}
    with open(os.path.join(store, "m", "x", "a b.bin"), "rb") as f:
        assert f.read() == b"abc"
    assert OB.content_type_of(store, "s3://m/x/a b.bin") == "image/png"
    assert OB.content_type_of(store, "s3://m/x/empty") is None
    # a copy has the content type of its source
    target = str(tmp_path / "target")
    inventory = spark.createDataFrame([("m", "x/a b.bin")], "bucket string, object_key string")
    copies = OB.copy_objects(blobs.select(F.col("path").alias("source_path")), inventory, store, target, "s3://copy/")
    assert {(r.status, r.objects) for r in OB.outcome_counts(copies).collect()} == {("copied", 1), ("missing", 3)}
    assert OB.content_type_of(target, "x/a b.bin") == "image/png"
