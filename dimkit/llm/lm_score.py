"""Scoring texts by prediction by partial matching (PPM), with counts from the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from dimkit.llm.frames import column, saved
from dimkit.llm.words import slices, split_words

#: Longest context in bytes. A context and its next byte make a positive long.
ORDER = 5
#: Bytes of text whose lookups travel together, and that are worked on at once.
CHUNK_BYTES, SLICE_BYTES = 24 << 20, 1 << 20
#: Slices whose keys are counted together, and the bits that a key leaves for its text's position.
COUNTED_SLICES, TEXT_BITS = 4, 63 - 8 * (ORDER + 1)
#: Between two words, and at the end of a text.
SPACE, END = b" ", b"\n"
PRIOR = 0.1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of the texts' words, the spaces between them and the texts' ends, and
    the position of its text.

    A key holds the ``ORDER`` bytes before it, the latest in the highest place, then the byte
    itself. A-Z are lower-cased; before a text stands an end.
    """
    start = bytes(ORDER - 1) + END
    values = [start + SPACE.join((t or b"").lower().split()) + END for t in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([len(v) for v in values], np.int64)
    buffer = np.frombuffer(b"".join([*values, bytes(8)]), np.uint8)
    # The eight bytes from each place on as one number, in which later bytes stand higher.
    keys = np.ndarray(len(buffer) - 8, "<i8", buffer, strides=(1,)) & ((1 << (8 * ORDER)) - 1)
    keys <<= 8
    keys |= buffer[ORDER : len(buffer) - 8 + ORDER]
    own = np.ones(len(keys), bool)  # not those whose byte lies in the next text's start
    own[(np.cumsum(sizes)[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return keys[own], np.repeat(np.arange(len(values), dtype=np.int32), sizes - ORDER)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key below 0 for each different word of the texts and for the texts' ends; for each token
    the place of its key, and the position of its text. Equal words (A-Z in lower case) have the
    same key, a 63-bit hash."""
    words, first = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    different = [*coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
    keys = np.fromiter(map(xxh64_intdigest, different), np.uint64, len(different)) | np.uint64(1 << 63)
    token = np.concatenate([coded.indices.to_numpy(), np.full(len(texts), len(different) - 1)])
    return keys.view(np.int64), token, np.concatenate([np.repeat(np.arange(len(texts)), np.diff(first)), np.arange(len(texts))])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs. Sorts ``keys`` in place."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def summed(keys: np.ndarray, text: np.ndarray, n_texts: int, table: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each text the sum of its keys' values, from a sorted table that has all keys.

    Keys are 8 * (``ORDER`` + 1) bits long, so a text's position fits below them: numbers are sorted
    faster than places, and each different key is looked up once.
    """
    both = np.sort((keys << TEXT_BITS) | text)
    keys, text = both >> TEXT_BITS, both & ((1 << TEXT_BITS) - 1)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    found = value[np.searchsorted(table, keys[first])]
    return np.bincount(text, np.repeat(found, np.diff(np.append(first, len(keys)))), n_texts)


def code_lengths(keys: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each key's byte after its context.

    ``keys`` are all that share their two latest bytes, distinct, each seen ``n`` times in
    training, which may be 0; ``pairs[a, b]`` counts byte b after byte a anywhere. From the longest
    context down, a byte seen there is coded by its count, any other by an escape to the next
    shorter context, in which the bytes already passed over are excluded. As many bytes are new in
    a context as have been seen once there, which estimates the escape (PPM method X).
    """
    byte, result, open_ = keys & 255, np.zeros(len(keys)), np.ones(len(keys), bool)

    def code(count: np.ndarray, total: np.ndarray, once: np.ndarray) -> None:
        seen, passed = open_ & (count > 0), open_ & (count == 0) & (total > 0)
        escape = (once + 0.5) / (total + once + 1)
        result[seen] += np.log10((1 - escape[seen]) * count[seen] / total[seen])
        result[passed] += np.log10(escape[passed])
        open_[seen] = False

    latest = int(keys[0] >> (8 * ORDER)) if len(keys) else 0
    single = pairs.sum(axis=0)
    longer = seen_entry = np.zeros(0, np.int64)
    for order in range(ORDER, 0, -1):
        if order > 1:
            context = keys >> (8 * (ORDER - order + 1))
            _, entry, gram = np.unique((context << 8) | byte, return_index=True, return_inverse=True)
            _, context = np.unique(context, return_inverse=True)
            count = np.bincount(gram, n)[gram]
            total = np.bincount(context[entry], count[entry])[context]
            entry = entry[count[entry] > 0]
            once = np.bincount(context[entry], count[entry] == 1, context.max(initial=0) + 1)[context]
        else:
            count, total = pairs[latest, byte], np.full(len(keys), pairs[latest].sum())
            once = np.full(len(keys), np.count_nonzero(pairs[latest] == 1))
        if order < ORDER:
            size = longer.max(initial=0) + 1
            total = total - np.bincount(longer[seen_entry], count[seen_entry], size)[longer]
            once = once - np.bincount(longer[seen_entry], count[seen_entry] == 1, size)[longer]
        code(count, total, once)
        if order > 1:
            longer, seen_entry = context, entry
    new = (single > 0) & (pairs[latest] == 0)
    code(single[byte], np.full(len(keys), single[new].sum()), np.full(len(keys), np.count_nonzero(single[new] == 1)))
    result[open_] -= np.log10(max(1, 256 - np.count_nonzero(single)))
    return result


def score_texts(docs: DataFrame, id_col: str, text_col: str, train: Column) -> DataFrame:
    """Score every text with a model of the texts for which ``train`` holds.

    Returns (``id_col``, n_tokens, n_known, train_tokens, base_score, score). Tokens are the words
    between ASCII white space, A-Z in lower case, and one end per text. ``score`` is the log10
    probability of these by PPM over their bytes, ``base_score`` that by smoothed token counts
    alone. A null text is empty: it has only its end. A null ``train`` counts as false. Repeated
    rows count as often as they occur and are scored each. An empty table gives an empty result.

    Counts cover all training texts and stay on the cluster; the driver gets only those of byte
    pairs, 65,536 at most. For scoring, texts are dealt into chunks of about ``CHUNK_BYTES``. Only
    a chunk's distinct contexts and words meet the tables of counts, and come back to it.
    """
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, "text", SLICE_BYTES)
        while some := list(islice(parts, COUNTED_SLICES)):
            found: dict[int, list[np.ndarray]] = {0: [], 1: []}
            for batch in some:
                trained = batch.column("train").to_numpy(zero_copy_only=False)
                (keys, text), (words, token, of_token) = text_bytes(batch.column("text")), text_tokens(batch.column("text"))
                for own, rows in enumerate((~trained, trained)):
                    found[own] += [keys[rows[text]], words[token[rows[of_token]]]]
            for own in (0, 1):
                different, n = distinct(np.concatenate(found.pop(own)))
                yield pa.record_batch([different, n * own], ["key", "n"])

    counts = saved(rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    words, contexts = counts.where("key < 0"), counts.where("key >= 0")
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    pairs = np.zeros((256, 256))
    latest = F.shiftright("key", 8 * ORDER)
    for row in contexts.groupBy(latest.alias("a"), F.col("key").bitwiseAND(255).alias("b")).agg(F.sum("n").alias("n")).collect():
        pairs[row.a, row.b] = row.n

    def code(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        return pa.table({"key": keys, "value": code_lengths(keys, table["n"].to_numpy(), pairs)})

    coded = contexts.groupBy(F.shiftright("key", 8 * (ORDER - 1)).alias("context")).applyInArrow(code, "key long, value double")
    values = saved(coded.union(words.select("key", F.col("n").cast("double"))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            for c in np.unique(chunk):
                own = slices([batch.filter(pa.array(chunk == c))], "text", SLICE_BYTES)
                asked, _ = distinct(np.concatenate([k for part in own for k in (distinct(text_bytes(part.column("text"))[0])[0], text_tokens(part.column("text"))[0])]))
                yield pa.record_batch([np.full(len(asked), c), asked], ["chunk", "key"])

    smoothed = known.n + PRIOR * (known.distinct + 1)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = answers["key"].to_numpy()
        order = np.argsort(keys)
        keys, value = keys[order], answers["value"].to_numpy()[order]
        del answers, order
        parts = []
        for batch in slices(texts.to_batches(1 << TEXT_BITS), "text", SLICE_BYTES):
            byte, of_byte = text_bytes(batch.column("text"))
            words, token, of_token = text_tokens(batch.column("text"))
            n, rows = value[np.searchsorted(keys, words)], batch.num_rows
            parts.append(pa.table({
                "id": batch.column("id"),
                "n_tokens": np.bincount(of_token, minlength=rows),
                "n_known": np.bincount(of_token[(n > 0)[token]], minlength=rows),
                "train_tokens": np.full(rows, known.n),
                "base_score": np.bincount(of_token, np.log10((n + PRIOR) / smoothed)[token], rows),
                "score": summed(byte, of_byte, rows, keys, value),
            }))
        return pa.concat_tables(parts)

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("id", F.length("text")), F.lit(size // CHUNK_BYTES + 1))
    dealt = rows.select("id", "text", chunk.alias("chunk")).repartition("chunk")
    answers = dealt.mapInArrow(ask, "chunk long, key long").join(values, "key")
    longs, doubles = ("n_tokens", "n_known", "train_tokens"), ("base_score", "score")
    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), *(T.StructField(c, T.LongType()) for c in longs), *(T.StructField(c, T.DoubleType()) for c in doubles),
    ])
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema).withColumnRenamed("id", id_col)
