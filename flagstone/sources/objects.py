"""Object-store operators: recursive listing, copies and byte exports, as Spark jobs.

A store is named by a root URI: ``s3://...`` (or any URI pyarrow resolves)
for a remote store, or a local folder.  Object paths ``s3://bucket/key`` map
to ``<root>/bucket/key``.  All object I/O runs in executor tasks through
``pyarrow.fs``, one filesystem per task, so the work spreads with the data.

A remote store records the content type as object metadata.  pyarrow's
local filesystem drops metadata, so a local store keeps it in the
``user.content_type`` extended attribute; where the file system has none,
storing an object with a content type fails.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.paths import SCHEME, object_bucket, object_prefix

LIST_SCHEMA = "path string, is_dir boolean, size_bytes long"
CONTENT_TYPE_ATTR = "user.content_type"
LOG = logging.getLogger(__name__)


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """pyarrow filesystem and base path for a store root."""
    if "://" in root and not root.startswith("file://"):
        fs, base = pafs.FileSystem.from_uri(root)
        return fs, base.rstrip("/")
    local = root[len("file://"):] if root.startswith("file://") else root
    return pafs.LocalFileSystem(), os.path.abspath(local).rstrip("/")


def _content_type(fs: pafs.FileSystem, path: str) -> str | None:
    if isinstance(fs, pafs.LocalFileSystem):
        if CONTENT_TYPE_ATTR not in os.listxattr(path):
            return None
        return os.getxattr(path, CONTENT_TYPE_ATTR).decode("utf-8")
    with fs.open_input_stream(path) as stored:
        return (stored.metadata() or {}).get(b"Content-Type", b"").decode("utf-8") or None


@contextmanager
def _writing(fs: pafs.FileSystem, path: str, content_type: str | None):
    """A stream into a new object of the given content type; a type that can't be kept is an error."""
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path, metadata={"Content-Type": content_type} if content_type else None) as out:
        yield out
    if isinstance(fs, pafs.LocalFileSystem):
        if content_type:
            os.setxattr(path, CONTENT_TYPE_ATTR, content_type.encode("utf-8"))
        elif CONTENT_TYPE_ATTR in os.listxattr(path):
            os.removexattr(path, CONTENT_TYPE_ATTR)


def _list_level(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(root)
        for batch in batches:
            paths, dirs, sizes = [], [], []
            for folder in batch["path"]:
                for info in fs.get_file_info(pafs.FileSelector(folder, recursive=False)):
                    paths.append(info.path)
                    is_dir = info.type == pafs.FileType.Directory
                    dirs.append(is_dir)
                    sizes.append(None if is_dir else int(info.size or 0))
            yield pd.DataFrame({"path": paths, "is_dir": dirs,
                                "size_bytes": pd.array(sizes, dtype="Int64")})
    return run


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth: ``key`` (relative, '/'-separated) and size.

    The tree is walked one level per step; each level's folders are listed
    in parallel tasks, and each level is checkpointed.  Empty files, hidden
    files and markers such as ``_SUCCESS`` are all listed.
    """
    _, base = filesystem(root)
    level = spark.createDataFrame([(base,)], "path string")
    files = []
    while True:
        width = max(1, min(spark.sparkContext.defaultParallelism * 4, 10_000))
        entries = level.repartition(width).mapInPandas(_list_level(root), LIST_SCHEMA).checkpoint(eager=True)
        files.append(entries.where(~F.col("is_dir")))
        level = entries.where(F.col("is_dir")).select("path")
        if level.isEmpty():
            break
    out = files[0]
    for part in files[1:]:
        out = out.unionByName(part)
    prefix = base + "/"
    return out.select(F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("key"), "size_bytes")


def is_object_path(path) -> object:
    """Well-formed ``s3://bucket/key`` with a non-empty bucket and key (case-sensitive scheme)."""
    bucket, key = object_bucket(path), object_prefix(path)
    return (path.startswith(SCHEME) & bucket.isNotNull() & (F.length(bucket) > 0)
            & key.isNotNull() & (F.length(key) > 0))


def _copy_task(store_root: str, target_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = filesystem(store_root)
        dst_fs, dst_base = filesystem(target_root)
        for batch in batches:
            statuses = []
            for bucket, key in zip(batch["bucket"], batch["key"]):
                source = f"{src_base}/{bucket}/{key}"
                target = f"{dst_base}/{key}"
                src_info = src_fs.get_file_info(source)
                if src_info.type != pafs.FileType.File:
                    statuses.append("missing")
                    continue
                kind = _content_type(src_fs, source)
                with src_fs.open_input_stream(source) as src, _writing(dst_fs, target, kind) as dst:
                    while True:
                        chunk = src.read(1 << 20)
                        if not chunk:
                            break
                        dst.write(chunk)
                statuses.append("copied")
            yield batch.assign(status=statuses)
    return run


def copy_objects(manifest: DataFrame, inventory: DataFrame, store_root: str, target_root: str,
                 target_prefix: str, partitions: int | None = None) -> DataFrame:
    """Copy each distinct manifest path's object to ``target_prefix + key``.

    One row per distinct non-null ``source_path``: 'invalid' unless it is
    ``s3://bucket/key``; 'missing' when the inventory has no such object;
    otherwise 'copied' with its content type, over whatever the target held
    before.  The number of rows of each status is logged.
    ``target_path`` is set for copied rows only.
    """
    paths = manifest.where(F.col("source_path").isNotNull()).select("source_path").distinct()
    checked = paths.select("source_path", is_object_path(F.col("source_path")).alias("_ok"),
                           object_bucket(F.col("source_path")).alias("bucket"),
                           object_prefix(F.col("source_path")).alias("key"))
    objects = inventory.select("bucket", F.col("object_key").alias("key")).distinct() \
        .withColumn("_found", F.lit(True))
    known = checked.join(objects, ["bucket", "key"], "left")
    to_copy = known.where(F.col("_ok") & F.col("_found").isNotNull()).select("source_path", "bucket", "key")
    if partitions:
        to_copy = to_copy.repartition(partitions)
    copied = to_copy.mapInPandas(_copy_task(store_root, target_root),
                                 "source_path string, bucket string, key string, status string")
    copied = copied.checkpoint(eager=True)
    others = known.where(~(F.col("_ok") & F.col("_found").isNotNull())).select(
        "source_path", F.lit(None).cast("string").alias("target_path"),
        F.when(F.col("_ok"), F.lit("missing")).otherwise(F.lit("invalid")).alias("status"))
    done = copied.select(
        "source_path",
        F.when(F.col("status") == "copied", F.concat(F.lit(target_prefix), F.col("key"))).alias("target_path"),
        "status")
    copies = done.unionByName(others)
    LOG.info("copies: %s", dict(map(tuple, outcome_counts(copies).collect())))
    return copies


def outcome_counts(copies: DataFrame) -> DataFrame:
    """Rows per copy status."""
    return copies.groupBy("status").agg(F.count(F.lit(1)).alias("objects"))


def store_key(path: str) -> str:
    """Location of an object path inside a store root: ``s3://bucket/key`` -> ``bucket/key``."""
    if path.startswith(SCHEME):
        path = path[len(SCHEME):]
    return path.lstrip("/")


def content_type_of(store_root: str, path: str) -> str | None:
    """Content type recorded for a stored object, if any."""
    fs, base = filesystem(store_root)
    return _content_type(fs, f"{base}/{store_key(path)}")


def _put_task(store_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(store_root)
        for batch in batches:
            sizes = []
            for path, content, ctype in zip(batch["path"], batch["content"], batch["content_type"]):
                data = bytes(content)
                with _writing(fs, f"{base}/{store_key(path)}", ctype if isinstance(ctype, str) else None) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": batch["path"], "written": True,
                                "size_bytes": pd.array(sizes, dtype="Int64")})
    return run


def put_objects(blobs: DataFrame, store_root: str, partitions: int | None = None) -> DataFrame:
    """Store each path's bytes with its content type; one status row per distinct path.

    Rows with null content are not written; when a path has several rows
    with content one is written.  ``size_bytes`` is the stored length.
    """
    chosen = blobs.groupBy("path").agg(
        F.max_by(F.struct("content", "content_type"), F.col("content").isNotNull()).alias("_b"))
    chosen = chosen.select("path", "_b.content", "_b.content_type")
    writable = chosen.where(F.col("content").isNotNull())
    if partitions:
        writable = writable.repartition(partitions)
    written = writable.mapInPandas(_put_task(store_root), "path string, written boolean, size_bytes long") \
        .checkpoint(eager=True)
    skipped = chosen.where(F.col("content").isNull()).select(
        "path", F.lit(False).alias("written"), F.lit(None).cast("long").alias("size_bytes"))
    return written.unionByName(skipped)
