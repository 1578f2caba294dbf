"""Text encoders: turning texts into fixed-length float vectors.

An encoder is any object with ``dim`` and ``encode(texts) -> ndarray`` of
shape (len(texts), dim).  It runs inside an iterator Pandas UDF, so a model
(for example an ONNX sentence encoder) is built once per task and fed Arrow
batches.  The default is a deterministic signed feature-hashing encoder over
lower-cased words: lexical, dependency-free and reproducible bit for bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.operators.text_similarity import WORD_PATTERN

_WORD = regex.compile(WORD_PATTERN)


class HashedTokenEncoder:
    """Signed hashing of lower-cased words (plus a constant token), L2-normalized.

    The constant token keeps every vector, even that of the empty text,
    non-zero, so each text can be compared by cosine.
    """

    def __init__(self, dim: int = 384, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def encode(self, texts) -> np.ndarray:
        known: dict[str, tuple[int, float]] = {}  # words repeat, so each is hashed once in a batch
        places, signs = [], []
        for i, text in enumerate(texts):
            for token in ["\x00"] + _WORD.findall((text or "").lower()):
                if token not in known:
                    h = xxhash.xxh64_intdigest(token, seed=self.seed)
                    known[token] = h % self.dim, 1.0 if (h >> 63) & 1 == 0 else -1.0
                place, sign = known[token]
                places.append(i * self.dim + place)
                signs.append(sign)
        out = np.bincount(np.array(places, np.int64), signs, len(texts) * self.dim).reshape(len(texts), self.dim)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return (out / np.where(norms == 0, 1.0, norms)).astype(np.float32)


def embed_column(text: Column, encoder_factory: Callable[[], object] = HashedTokenEncoder) -> Column:
    """Column of ``array<float>`` vectors; the encoder is built once per task."""

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            vectors = encoder.encode(texts.tolist())
            yield pd.Series(list(vectors))

    return encode(text)


def embed_distinct(df: DataFrame, text_col: str = "text",
                   encoder_factory: Callable[[], object] = HashedTokenEncoder) -> DataFrame:
    """One row per distinct non-null text with its vector; each text is encoded once."""
    texts = df.where(F.col(text_col).isNotNull()).select(text_col).distinct()
    return texts.select(text_col, embed_column(F.col(text_col), encoder_factory).alias("vector"))
