"""Token ids of whole texts, each distinct piece of text encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from dimkit.llm.words import split_words


class PieceMemory:
    """The token ids of pieces of text, each distinct piece encoded once.

    Pieces come back often, so their ids are remembered under the pieces' 64-bit hashes, up to
    ``remember`` pieces; after that the memory starts anew. Arrays hold it: about 30 MB for a million.
    ``encode`` gives the ids of a list of pieces, one after another, and each piece's number of ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remember: int = 1_000_000):
        self.encode, self.remember = encode, remember
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted, and the pieces' numbers
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids, one after another, and where each piece's ids start (one more entry than pieces)."""
        coded = pieces.dictionary_encode()
        hashes = np.fromiter(map(xxh64_intdigest, coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
        if len(self.hashes) > self.remember:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(coded.dictionary.take(pa.array(new)).to_numpy(zero_copy_only=False).tolist(), hashes[new])
        piece = self.order[np.searchsorted(self.hashes, hashes)][coded.indices.to_numpy()] if len(hashes) else np.zeros(0, np.int64)
        lengths = self.starts[piece + 1] - self.starts[piece]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[piece] - upto[:-1], lengths)
        source += np.arange(upto[-1])
        return self.ids[source], upto

    def _learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        ids, lengths = self.encode(pieces)
        known = len(self.order)
        by_hash = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[by_hash])
        self.hashes, self.order = np.insert(self.hashes, place, hashes[by_hash]), np.insert(self.order, place, known + by_hash)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words, one after another, and each word's number of ids."""
    ids, lengths = [], []
    for i in range(0, len(words), 4096):
        lines = [words[j : min(j + 256, i + 4096)] for j in range(i, min(i + 4096, len(words)), 256)]
        for line, found in zip(lines, tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.cumsum([0, *(len(w) + 1 for w in line[:-1])])
            at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            lengths.append(np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(line)))
            ids.append(np.array(found.ids, np.uint32))
    return np.concatenate(ids), np.concatenate(lengths)


class WordTokenizer:
    """Encodes texts with a tokenizer for which white space is always a border between tokens.

    The ids of a text are then those of its words in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already; threads take memory
        # The memory doesn't refer back to this object, so that both go as soon as they are given up.
        self.memory = PieceMemory(partial(encode_words, Tokenizer.from_file(path)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after another, and where each text's ids start (one more entry
        than texts). A null text has no ids."""
        words, first = split_words(texts)
        ids, upto = self.memory.ids_of(words)
        return ids, upto[first]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which serves the tasks that the worker runs in turn."""
    return WordTokenizer(path)


def release_tokenizers() -> None:
    """Give up the tokenizers that earlier tasks left in this Python worker, for steps that need none."""
    word_tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()
