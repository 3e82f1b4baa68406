"""Byte-level BPE against the tiktoken library. The texts are made up for the tests."""

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from dimkit.llm import byte_pairs
from dimkit.llm.byte_pairs import SPLIT, BytePairs, decoded, encoded

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(RANKS, SPLIT)


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def ids(pairs, text):
    return pairs.encode(pa.array([text]))[0].tolist()


@pytest.mark.parametrize("letters", ["ab", "aA", "the in", "éa ", "=- ", "0123", "lorem ipsum", "中文a", "x", "aeiounrst", "\t\n  a"])
def test_same_ids_as_the_library(pairs, library, letters, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK", 50)  # so that pieces span several blocks
    r = random.Random(letters)
    for _ in range(300):
        text = "".join(r.choice(letters) for _ in range(r.randint(0, 300)))
        assert ids(pairs, text) == library.encode_ordinary(text)


def test_dead_ends_are_taken_back(tmp_path):
    """A vocabulary in which the longest last token often has no left neighbour that fits."""
    r = random.Random(3)
    tokens = [bytes([b]) for b in range(256)]
    while len(tokens) < 400:
        new = r.choice([b"a", b"b", b"c", *tokens[256:]]) + r.choice([b"a", b"b", b"c", *tokens[256:]])
        if new not in tokens and len(new) < 9:
            tokens.append(new)
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    own = BytePairs(str(path), SPLIT)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    for _ in range(2000):
        text = "".join(r.choice("abc") for _ in range(r.randint(1, 40)))
        assert ids(own, text) == library.encode_ordinary(text)


def test_texts_keep_apart(pairs, library, monkeypatch):
    """Ids of many texts at once, looked up in several steps, with empty and null texts between them."""
    monkeypatch.setattr(byte_pairs, "AT_ONCE", 5)
    texts = ["", None, "one two three four five six", "x", None, "seven  eight", ""]
    found, first = pairs.encode(pa.array(texts))
    assert [found[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t or "") for t in texts]
    assert [len(part) for part in pairs.encode(pa.array([], pa.string()))] == [0, 1]


def test_long_piece_in_linear_time(pairs):
    piece = "ab" * 200_000
    assert b"".join(pairs.tokens[i] for i in ids(pairs, piece)) == piece.encode()


def test_round_trip_in_spark(documents, library):
    texts = [None, "", " ", "It's <|endoftext|> here", "naïve café\r\n\n", "word " * 30_000, "同じ文", "同じ文", "\x00\x85 　x"]
    rows = documents(list(enumerate(texts))).withColumn("ids", encoded(F.col("text"), RANKS)).withColumn("bytes", decoded(F.col("ids"), RANKS)).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["bytes"]) == text.encode()


def test_empty_table_and_null_ids(documents, spark):
    assert documents([]).select(encoded(F.col("text"), RANKS)).collect() == []
    got = spark.createDataFrame([(None,), ([],), ([72, 73],)], "ids array<int>").select(decoded(F.col("ids"), RANKS).alias("b")).collect()
    assert [bytes(r.b) for r in got] == [b"", b"", b"ij"]


def test_vocabulary_without_some_bytes(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"YQ== 0\n")
    with pytest.raises(ValueError, match="no token for the bytes"):
        BytePairs(str(path), SPLIT)
