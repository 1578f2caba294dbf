"""Token files for training: the ids of all documents in document order, in wavelet-matrix shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.shared import SLICE_CHARS, open_store, store_table, text_slices
from flagstone.llm.wavelet import WaveletFile, pack
from flagstone.llm.word_tokens import word_tokens

#: Tokens of a shard; one more document may go beyond.
SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = "task int, shard int, path string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every document and write the ids to shard files in ascending ``doc_id`` order.

    ``tokenizer`` is the description of a `tokenizers` tokenizer that drops
    white space; ``end_id`` follows each document.  Returns the shards with
    their order (task, shard), path and size.  Null texts count as empty,
    null doc_ids come first, and rows that repeat a doc_id stay next to each
    other.  Other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, (fs, base) = word_tokens(spec.value), open_store(folder)
        task, shard = TaskContext.get().partitionId(), 0
        names: list = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def flush() -> pd.DataFrame:
            nonlocal shard
            size = np.concatenate(lengths)
            path = f"{base}/tokens-{task:06d}-{shard:04d}.wvlt"
            with fs.open_output_stream(f"{path}.{TaskContext.get().taskAttemptId()}") as out:
                out.write(pack(np.concatenate(ids), names, size))
            fs.move(f"{path}.{TaskContext.get().taskAttemptId()}", path)
            row = pd.DataFrame({"task": [task], "shard": [shard], "path": [path], "n_docs": [len(names)],
                                "n_tokens": [int(size.sum())]})
            shard += 1
            for x in (names, ids, lengths):
                x.clear()
            return row

        for batch in batches:
            keys = iter(batch["doc_id"].astype("Int64"))
            for texts in text_slices(batch["text"], min(SLICE_CHARS, shard_tokens)):
                flat, size = encoder.flat(texts)
                ids.append(np.insert(flat, np.cumsum(size), end_id))
                lengths.append(size + 1)
                names.extend(None if key is pd.NA else int(key) for _, key in zip(texts, keys))
                if sum(map(len, ids)) >= shard_tokens:
                    yield flush()
        if names:
            yield flush()

    fs, base = open_store(folder)
    fs.create_dir(base, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store_table(ordered.mapInPandas(write, SHARD_SCHEMA), "token-shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Each document as its shard file has it: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    # one row per shard of millions of tokens, so the running sum is over a small table
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                fs, base = open_store(path)
                with fs.open_input_stream(base) as file:
                    shard = WaveletFile(file.read())
                tokens, (names, size) = shard.tokens().astype("<u4"), shard.documents
                start = np.cumsum(size) - size
                for a in range(0, len(names), 2000):
                    own = slice(a, a + 2000)
                    yield pd.DataFrame({
                        "doc_id": pd.array(names[own], "Int64"), "start": first + start[own], "n_tokens": size[own],
                        "ids": [tokens[s:s + n].tobytes() for s, n in zip(start[own], size[own])]})

    spread = placed.repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")

