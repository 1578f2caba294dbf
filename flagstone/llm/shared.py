"""Small helpers that several training-data operators use."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from flagstone.session import local_path, scratch_path

#: Characters of text that a task turns into Python objects at a time.
SLICE_CHARS = 4_000_000

#: Session setting that deletes an execution's shuffle files at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it again.

    This cuts lineage: later steps survive lost executors without running the
    earlier ones once more.  The shuffle files behind the table aren't needed
    any more, so Spark is told to delete them as soon as it is written.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file URI, for use inside tasks."""
    local = local_path(uri)
    if "://" in local:
        return pafs.FileSystem.from_uri(local)
    return pafs.LocalFileSystem(), local


def text_slices(texts: Iterable, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task; the idle worker process would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
