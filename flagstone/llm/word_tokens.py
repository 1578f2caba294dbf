"""Token ids of whole texts by a tokenizer of the ``tokenizers`` library that drops white space."""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer

from flagstone.llm.byte_bpe import byte_letters
from flagstone.llm.chunk_ids import ChunkIds

#: Control characters that Python splits at and the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Marks that form tokens of their own behind a letter or digit.
TAIL = ".,;:!?|"
#: Letters up to here are the same after normalizing, apart from their case.
PLAIN = "\xff"


def read_tokenizer_file(path: str) -> str:
    """The tokenizer's description; it is small (one entry per token) and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTokens:
    """Encodes texts as the library does without special tokens.

    The tokenizer drops white space before it merges, so a text's ids are
    those of its white-space separated chunks in a row.  The library encodes
    each distinct chunk once.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.letters = {k: "".join(letters[b] for b in chr(k).encode()) for k in range(128, 256)}
        self.chunks = ChunkIds(self._encode, self._shorter)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        out: list = [None] * len(chunks)
        rest = []
        for k, chunk in enumerate(chunks):
            if chunk.isalpha() and max(chunk) <= PLAIN:  # one word that needs no normalizing
                out[k] = [token.id for token in self.tokenizer.model.tokenize(chunk.translate(self.letters))]
            else:
                rest.append(k)
        for k, encoding in zip(rest, self.tokenizer.encode_batch_fast([chunks[k] for k in rest],
                                                                      add_special_tokens=False)):
            out[k] = encoding.ids
        return out

    @staticmethod
    def _shorter(chunk: str) -> tuple[str, ...] | None:
        if chunk.isalpha() and max(chunk) <= PLAIN:
            return None if (small := chunk.lower()) == chunk else (small,)
        word = chunk.rstrip(TAIL)
        if word != chunk and word and word[-1].isalnum():
            return word, chunk[len(word):]
        return None

    def flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each."""
        return self.chunks.flat([text.split(" ") if any(c in text for c in NOT_SPACE) else text.split()
                                 for text in texts])


@functools.lru_cache(maxsize=2)
def word_tokens(description: str) -> WordTokens:
    """The encoder of this worker process, with the chunks of earlier tasks."""
    return WordTokens(description)
