"""Byte-level BPE by guess and check.

The longest token that fits is taken again and again; that guess is right for
most words.  A row of tokens is what merging gives exactly when every two
neighbours would also stay apart on their own, so all neighbours of all new
words are tested at once.  Only words with a failing pair are merged step by
step.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from flagstone.llm.chunk_ids import ChunkIds
from flagstone.llm.shared import release_memory, text_slices

#: White space by Unicode; Python's own class has four control characters more.
SPACE = "\t-\r \x85\xa0  -     　"
#: Splits of the text that no word of the tokenizer's own pattern reaches across.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
TAIL = ".,;:!?|"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of a byte-level BPE description of the ``tokenizers`` library."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a plain byte-level BPE tokenizer")
        as_bytes = {token: bytes(map(letters.__getitem__, token)) for token in model["vocab"]
                    if all(c in letters for c in token)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        id_of = {as_bytes[token]: i for token, i in model["vocab"].items() if token in as_bytes}
        size = 1 + max([*model["vocab"].values(), *self.added.values()])
        self.size = size
        self.bytes_of = [b""] * size
        for token, i in id_of.items():
            self.bytes_of[i] = token
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        #: Merges by their two ids, and the id that each rank makes.
        table = np.array([(id_of[as_bytes[a]], id_of[as_bytes[b]], id_of[as_bytes[a] + as_bytes[b]], rank)
                          for rank, (a, b) in enumerate(merges)], np.int64).reshape(-1, 4)
        self.result, self.never = table[:, 2], len(merges)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        self.codes, self.ranks = table[:, 0] * size + table[:, 1], table[:, 3]
        #: Rank of the merge that makes each id (-1: a single byte), and the two ids that it joins.
        self.made, self.parts = np.full(size, -1), np.zeros((size, 2), np.int64)
        # tokens that merging their own bytes gives back, short ones first; only these may be guessed
        self.single = np.array([id_of[bytes([b])] for b in range(256)])
        own = np.zeros(size, bool)
        own[self.single] = True
        length = np.array([len(token) for token in self.bytes_of])[table[:, 2]]
        for n in np.unique(length):
            left, right, made, rank = table[length == n].T
            good = own[left] & own[right]
            good[good] = self.apart(left[good], right[good], joined=True)
            own[made[good]], self.made[made[good]] = True, rank[good]
            self.parts[made[good]] = np.stack((left[good], right[good]), axis=1)
        self.guess = {token: i for token, i in id_of.items() if own[i]}
        self.longest = max(map(len, self.guess))
        self.words = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.letters = letters
        self.chunks = ChunkIds(self._encode, self._shorter)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two ids, ``never`` where there is none."""
        code = left * self.size + right
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[place] == code, self.ranks[place], self.never)

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of all words at once.

        In each round every word's neighbours of lowest rank become one, from
        left to right.  A word whose neighbours can't merge is done.
        """
        if not words:
            return []
        length = np.fromiter(map(len, words), np.int64, len(words))
        ids, word = self.single[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), length)
        rank = np.append(self.rank_of(ids[:-1], ids[1:]), self.never)
        rank[np.cumsum(length) - 1] = self.never
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            go = lowest < self.never
            done.append((word[~go], ids[~go]))
            ids, word, rank, lowest = ids[go], word[go], rank[go], lowest[go]
            at = np.flatnonzero(rank == lowest)
            # of equal merges that overlap, every second one counts
            number = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
            at = at[(number - start) % 2 == 0]
            ids[at] = self.result[rank[at]]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, word, rank = ids[stay], word[stay], rank[stay]
            at -= np.arange(len(at))
            near = np.concatenate((at, at[at > 0] - 1))
            after = np.minimum(near + 1, len(ids) - 1)
            inside = (after > near) & (word[after] == word[near])
            rank[near] = np.where(inside, self.rank_of(ids[near], ids[after]), self.never)
        word, ids = (np.concatenate(x) for x in zip(*done))
        flat, ends = ids[np.argsort(word, kind="stable")].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def guessed(self, word: bytes) -> list[int]:
        """The longest token that fits, from left to right."""
        ids, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := self.guess.get(word[at:stop])) is None:
                stop -= 1
            ids.append(token)
            at = stop
        return ids

    def apart(self, left: np.ndarray, right: np.ndarray, joined: bool = False) -> np.ndarray:
        """For pairs of ids: does merging their joint bytes give the two again?

        All pairs are tested at once.  The merges that made the two ids are
        taken back, latest first.  The pair fails if the ids that then touch
        would merge before they become part of something longer.  ``joined``
        leaves out the merge of the two ids themselves.
        """
        good, at = np.ones(len(left), bool), np.arange(len(left))
        left_until, right_until = np.full((2, len(left)), self.never)
        while len(at):
            rank = np.full(len(at), self.never) if joined else self.rank_of(left, right)
            joined = False
            # equal merges go from left to right
            crossed = (rank < left_until) & (rank <= right_until)
            good[at[crossed]] = False
            go = ~crossed & ((self.made[left] >= 0) | (self.made[right] >= 0))
            at, left, right, left_until, right_until = (x[go] for x in (at, left, right, left_until, right_until))
            first, second = self.made[left], self.made[right]
            back = first > second
            left_until, right_until = np.where(back, first, left_until), np.where(back, right_until, second)
            left, right = np.where(back, self.parts[left, 1], left), np.where(back, right, self.parts[right, 0])
        return good

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; a word is a match of the tokenizer's split pattern."""
        guesses = [self.guessed(word) for word in words]
        length = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for ids in guesses for i in ids), np.int64, length.sum())
        owner = np.repeat(np.arange(len(words)), length)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inner[~self.apart(flat[inner], flat[inner + 1])]
        failed = np.unique(owner[wrong]).tolist()
        for k, ids in zip(failed, self.merged([words[k] for k in failed])):
            guesses[k] = ids
        return guesses

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        words, parts = [], []
        for chunk in chunks:
            if (bare := chunk.removeprefix(" ")).isalpha() and max(bare) <= "ɏ":
                words.append(chunk.encode())
                parts.append(1)
            else:
                own = [bytes(map(self.letters.__getitem__, w)) for w, _ in self.words.pre_tokenize_str(chunk)]
                words.extend(own)
                parts.append(len(own))
        ids = iter(self.encode_words(words))
        return [[i for _ in range(n) for i in next(ids)] for n in parts]

    @staticmethod
    def _shorter(chunk: str) -> tuple[str, ...] | None:
        word = chunk.rstrip(TAIL)
        return (word, chunk[len(word):]) if word != chunk and word and word[-1].isalnum() else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the text of an added token becomes that token."""
        pieces, owner = [], []
        for k, text in enumerate(texts):
            parts = self.added_split.split(text) if self.added and any(a in text for a in self.added) else (text,)
            pieces.extend(parts)
            owner.extend([k] * len(parts))
        flat, length = self.chunks.flat([() if piece in self.added else CHUNK.findall(piece) for piece in pieces])
        ends = np.cumsum(length)
        out: list = [[] for _ in texts]
        for k, piece, end, n in zip(owner, pieces, ends.tolist(), length.tolist()):
            out[k].append([self.added[piece]] if piece in self.added else flat[end - n:end])
        return [np.concatenate(x).astype("<u4") if len(x) > 1 else np.asarray(x[0], "<u4") for x in out]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, added tokens included; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def byte_bpe(description: str) -> ByteBpe:
    """The encoder of this worker process."""
    return ByteBpe(description)


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, ids, decoded`` and the text columns of ``keep``.

    ``tokenizer`` is the description of a byte-level BPE tokenizer; ``ids``
    are little-endian unsigned 32-bit integers and ``decoded`` is the text
    that the ids stand for, null without ``decode``.  Null texts count as empty, rows that repeat stay,
    doc_id may be null, and other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(spec.value)
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                ids = bpe.encode(texts)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done:done + len(texts)].astype("Int64").values,
                                    "ids": [x.tobytes() for x in ids], "decoded": [bpe.decode(x) if decode else None for x in ids],
                                    **{c: batch[c].iloc[done:done + len(texts)].values for c in keep}})
                done += len(texts)
        bpe.chunks.reset()
        release_memory()

    return docs.select("doc_id", "text", *keep).mapInPandas(run, ", ".join(
        ["doc_id long, ids binary, decoded string", *[f"{c} string" for c in keep]]))
