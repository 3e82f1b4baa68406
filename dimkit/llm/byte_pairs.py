"""Byte-level BPE: texts to token ids and back, by the ranks of a ``.tiktoken`` file.

A sequence of tokens is what the merges make of a piece of text exactly when every two neighbours
are what the merges make of those two alone. So no merging of whole pieces is needed: an Aho-Corasick
automaton names the longest token that ends at each byte, and tokens are put down from the end of the
piece, the longest that fits its right neighbour first. A place from which no token leads on is
never entered again. The work grows with the length of the piece, also for one without any space.
"""

from __future__ import annotations

import base64
import math
from array import array
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.llm.token_ids import PieceMemory

#: How texts are cut before merging: English contractions, then words, numbers and other signs with the
#: space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

AT_ONCE = 1 << 17  # pieces whose ids are looked up together
BLOCK = 1 << 16  # bytes of a piece searched at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encodes texts by the merges that the ranks of a vocabulary stand for."""

    def __init__(self, path: str, split: str):
        self.ranks = read_ranks(path)
        missing = [b for b in range(256) if bytes([b]) not in self.ranks]
        if missing:
            raise ValueError(f"{path} has no token for the bytes {missing}")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.reach = max(map(len, self.ranks))
        self.split = regex.compile(split)
        self.automaton = ahocorasick.Automaton()  # its strings hold one character a byte
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.memory = PieceMemory(self._encode)
        self.fits = lru_cache(1 << 17)(self._fits)
        self.shorter = cache(self._shorter)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after another, and where each text's ids start (one more entry
        than texts). A null text has no ids."""
        ids, first, pieces, ends = [], [np.zeros(1, np.int64)], [], []
        for i, text in enumerate(texts, 1):
            pieces += self.split.findall(text.as_py() or "")
            ends.append(len(pieces))
            if len(pieces) >= AT_ONCE or i == len(texts):
                found, upto = self.memory.ids_of(pa.array(pieces, pa.string()))
                ids.append(found)
                first.append(first[-1][-1] + upto[ends])
                pieces, ends = [], []
                pa.default_memory_pool().release_unused()
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate(first)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), array("q")
        for piece in pieces:
            found = self.merged(piece.encode())
            ids.extend(found)
            lengths.append(len(found))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def _fits(self, token: int, right: int | None) -> bool:
        """Whether the merges make these neighbours, or ``token`` at the end of a piece, of their bytes."""
        tokens = [self.tokens[i] for i in (token, right) if i is not None]
        parts = [bytes([b]) for b in b"".join(tokens)]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == math.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == tokens

    def _shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` ends with."""
        text = self.tokens[token]
        return next((self.ranks[text[i:]] for i in range(1, len(text)) if text[i:] in self.ranks), None)

    def _longest(self, text: str, start: int, end: int) -> dict[int, int]:
        """The longest token whose last byte is at each of the places from ``start`` to ``end``."""
        matches = self.automaton.iter(text, max(0, start - self.reach), min(end, len(text)))
        return dict(reversed(list(matches)))  # of one place's matches, the longest comes first

    def merged(self, piece: bytes) -> list[int]:
        """The ids that the merges make of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        fits, tokens, text = self.fits, self.tokens, piece.decode("latin-1")
        dead, found = set(), []  # ids from right to left
        end, token, right = len(piece), None, None
        low = high = 0  # the longest tokens are known for ends after low, up to high
        while end:
            if token is None:
                if not low < end <= high:
                    low = (end - 1) // BLOCK * BLOCK
                    high = low + BLOCK
                    longest = self._longest(text, low, high)
                token = longest[end - 1]
            start = end - len(tokens[token])
            if start not in dead and fits(token, right):
                found.append(token)
                end, token, right = start, None, token
                continue
            token = self.shorter(token)
            while token is None:  # nothing leads on from here: take back the token to the right
                dead.add(end)
                token = found.pop()
                end += len(tokens[token])
                right = found[-1] if found else None
                token = self.shorter(token)
        return found[::-1]


@cache
def byte_pairs(path: str, split: str) -> BytePairs:
    """One vocabulary per Python worker, which serves the tasks that the worker runs in turn."""
    return BytePairs(path, split)


def encoded(text: Column, ranks: str, split: str = SPLIT) -> Column:
    """The token ids of each text, as ``array<int>``, without special tokens.

    ``ranks`` is the path of a ``.tiktoken`` file that every executor can read; ``split`` the pattern
    that cuts texts into pieces. Texts of any length are encoded whole. Null and empty texts have no ids.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        ids, first = byte_pairs(ranks, split).encode(texts)
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32)))

    return encode.asNondeterministic()(text)  # or Spark encodes again for each use of the ids


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that each list of token ids stands for.

    Ids cut out of a text may end inside a character, so the result is binary. Null and empty lists
    give no bytes; an id that the vocabulary lacks fails the job. Spark looks the tokens up itself, in
    one array of them all, so no second Python process holds the vocabulary.
    """
    tokens = {rank: token.hex() for token, rank in read_ranks(ranks).items()}
    table = F.split(F.lit(",".join(tokens.get(i, "unknown") for i in range(max(tokens) + 1))), ",")
    parts = F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), "")
    return F.coalesce(F.unhex(F.coalesce(parts, F.lit(""))), F.raise_error(F.lit("token ids outside the vocabulary")).cast("binary"))
