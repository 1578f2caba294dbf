"""Token ids of recurring text chunks, worked out once per chunk and looked up from then on."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: A chunk is encoded again after the store was emptied at this many chunks; bounds a task's memory.
MOST_CHUNKS = 700_000


class ChunkIds(dict):
    """Maps a chunk to its number; the ids of all chunks lie end to end in one array.

    ``encode(chunks)`` returns one id list per chunk.  ``short(chunk)`` may
    name two smaller chunks whose ids in a row are those of the chunk, or one
    chunk with the same ids, or nothing.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]],
                 short: Callable[[str], tuple[str, ...] | None] = lambda chunk: None):
        self.encode, self.short = encode, short
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.made: list[tuple[int, tuple[int, ...]]] = []
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        parts = self.short(chunk)
        if parts is not None:
            numbers = tuple(self[part] for part in parts)
            if len(numbers) == 1:
                self[chunk] = numbers[0]
                return numbers[0]
            self.made.append((len(self.start) + len(self.new), numbers))
        self[chunk] = number = len(self.start) + len(self.new)
        self.new.append(chunk)
        return number

    def _settle(self) -> None:
        """Give every chunk seen for the first time its ids."""
        if not self.new:
            return
        first = len(self.start)
        made = dict(self.made)
        plain = [chunk for k, chunk in enumerate(self.new, first) if k not in made]
        encoded = iter(self.encode(plain))
        lists = [None if k in made else next(encoded) for k in range(first, first + len(self.new))]
        for k, numbers in made.items():
            lists[k - first] = [i for n in numbers
                                for i in (lists[n - first] if n >= first
                                          else self.ids[self.start[n]:self.start[n] + self.length[n]].tolist())]
        length = np.fromiter(map(len, lists), np.int64, len(lists))
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(length) - length))
        self.length = np.concatenate((self.length, length))
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in lists for i in ids), np.uint32, length.sum())))
        self.new, self.made = [], []

    def flat(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each a list of chunks, end to end, and the number of ids of each text."""
        if len(self) > MOST_CHUNKS:
            self.reset()
        chunks = [np.fromiter(map(self.__getitem__, text), np.int64, len(text)) for text in texts]
        self._settle()
        ends = np.cumsum([0, *map(len, chunks)])
        number = np.concatenate(chunks) if chunks else np.zeros(0, np.int64)
        length = self.length[number]
        after = np.concatenate(([0], np.cumsum(length)))
        at = np.repeat(self.start[number] - after[:-1], length) + np.arange(after[-1])
        return self.ids[at], np.diff(after[ends])
