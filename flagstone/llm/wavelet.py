"""Wavelet matrix: a sequence of token ids as bit-planes that can be searched while packed.

The first plane holds the highest bit of every id in text order.  Each next
plane holds the next bit, with the ids stably parted by the bit before:
those with 0 come first.  Rank (how many ones lie before a place) leads from
a plane to the next one, so one id, the count of an id in a range, and the
place of its k-th occurrence each take one step per plane.

A file holds one compressed frame per plane, one frame with the documents'
ids and lengths, and a directory of the frames at its end.
"""

from __future__ import annotations

import json
import struct
from functools import cached_property

import numpy as np
import zstandard

MAGIC = b"WVLT0001"


class Plane:
    """A packed bit vector with rank and select."""

    def __init__(self, packed: np.ndarray, n: int):
        self.packed, self.n = packed, n

    @cached_property
    def before(self) -> np.ndarray:
        """Ones before each byte."""
        return np.concatenate(([0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.n, bitorder="little").view(bool)

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3]) >> (at & 7) & 1

    def ones(self, end: int) -> int:
        """Ones before place ``end``."""
        whole = int(self.before[end >> 3])
        return whole + (int(self.packed[end >> 3]) & (1 << (end & 7)) - 1).bit_count() if end & 7 else whole

    def find(self, bit: int, k: int) -> int:
        """Place of the k-th ``bit``, from 0; it must exist."""
        counts = self.before if bit else np.arange(len(self.before)) * 8 - self.before
        at = (int(np.searchsorted(counts, k, side="right")) - 1) * 8
        left = k - int(counts[at >> 3])
        while self.bit(at) != bit or left:
            left -= self.bit(at) == bit
            at += 1
        return at


def pack(ids: np.ndarray, doc_ids: list, lengths: np.ndarray) -> bytes:
    """The file of a run of documents, whose ids lie end to end in ``ids``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    order = ids.astype(np.uint16 if bits <= 16 else np.uint32)
    frames, zeros = [], []
    for b in reversed(range(bits)):
        bit = (order >> b & 1).astype(bool)
        frames.append(compress(np.packbits(bit, bitorder="little").tobytes()))
        low = order[~bit]
        zeros.append(len(low))
        order = np.concatenate((low, order[bit]))
    frames.append(compress(json.dumps([doc_ids, lengths.tolist()]).encode()))
    directory = json.dumps({"n": len(ids), "zeros": zeros, "frames": [len(f) for f in frames]}).encode()
    return b"".join((MAGIC, *frames, directory, struct.pack("<I", len(directory)), MAGIC))


class WaveletFile:
    """Reads a packed file; a plane is unpacked when it is first needed."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC or data[-8:] != MAGIC:
            raise ValueError("not a complete wavelet file")
        size = struct.unpack("<I", data[-12:-8])[0]
        directory = json.loads(data[-12 - size:-12])
        self.data, self.n, self.zeros = data, directory["n"], directory["zeros"]
        self.ends = np.cumsum([8, *directory["frames"]]).tolist()
        self.planes: dict[int, Plane] = {}

    def _frame(self, k: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.data[self.ends[k]:self.ends[k + 1]])

    def plane(self, k: int) -> Plane:
        if k not in self.planes:
            self.planes[k] = Plane(np.frombuffer(self._frame(k), np.uint8), self.n)
        return self.planes[k]

    @cached_property
    def documents(self) -> tuple[list, np.ndarray]:
        """Document ids and their numbers of tokens, in file order."""
        doc_ids, lengths = json.loads(self._frame(len(self.zeros)))
        return doc_ids, np.array(lengths, np.int64)

    def tokens(self) -> np.ndarray:
        """All ids in text order: from the last plane up, each parting is undone."""
        order = np.zeros(self.n, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for k in reversed(range(len(self.zeros))):
            bit, z = self.plane(k).bits(), self.zeros[k]
            up = np.empty_like(order)
            up[~bit] = order[:z]
            up[bit] = order[z:] | order.dtype.type(1 << len(self.zeros) - 1 - k)
            order = up
        return order.astype(np.uint32)

    def token(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for k, z in enumerate(self.zeros):
            bit, ones = self.plane(k).bit(at), self.plane(k).ones(at)
            value, at = value << 1 | bit, z + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        for k, z in enumerate(self.zeros):
            a, b = self.plane(k).ones(start), self.plane(k).ones(end)
            bit = token >> len(self.zeros) - 1 - k & 1
            start, end = (z + a, z + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two places."""
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def place(self, token: int, k: int) -> int:
        """Place of the k-th occurrence of an id, from 0; IndexError if there are fewer."""
        a, b = self._range(token, 0, self.n)
        if not 0 <= k < b - a:
            raise IndexError(k)
        at = a + k
        for level in reversed(range(len(self.zeros))):
            bit, z = token >> len(self.zeros) - 1 - level & 1, self.zeros[level]
            at = self.plane(level).find(bit, at - z if bit else at)
        return at
