"""Packing tokenized documents into sequences of fixed length by best fit and local search."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.llm.frames import column, saved
from dimkit.llm.token_ids import word_tokenizer
from dimkit.llm.words import slices

#: Pieces that one task packs together; what is left over meets again on the next level.
GROUP = 4096


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut after every ``length`` ids: (id, piece,
    start, length, ids_crc32) per piece. A null text is empty: one piece with ``end_id`` alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in slices(batches, "text", 2 << 20):
            ids, first = words.encode(batch.column("text"))
            row, piece, start, size, crc = [], [], [], [], []
            for i, (a, b) in enumerate(zip(first, first[1:])):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for n, at in enumerate(range(0, len(own), length)):
                    part = own[at : at + length]
                    row.append(i), piece.append(n), start.append(at), size.append(len(part)), crc.append(zlib.crc32(part))
            yield pa.record_batch(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    fields = [T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]
    return rows.mapInArrow(cut, T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()), *fields]))


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: the longest first into the fullest bin that has room, then local
    search to empty further bins."""
    order = np.argsort(-lengths, kind="stable")
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free space, bin), sorted
    for i in order.tolist():
        size = int(lengths[i])
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([i])
            free, b = capacity - size, len(bins) - 1
        else:
            free, b = room.pop(at)
            bins[b].append(i)
            free -= size
        if free:
            insort(room, (free, b))
    _empty_bins(bins, lengths, capacity)
    out = np.empty(len(lengths), np.int64)
    for b, items in enumerate(x for x in bins if x):
        out[items] = b
    return out


def _empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> None:
    """Local search over underfull bins.

    The emptiest bin gives to the others: it moves a piece, swaps one for a shorter one or swaps
    one for two shorter ones in sum. Each step moves length from an emptier bin to a fuller one,
    so the squared fill rises and the search ends. It stops when a bin can't be emptied, or when
    no fewer bins could hold the total.
    """
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    needed = -(-int(fill.sum()) // capacity)
    used = len(bins)
    while used > needed:
        under = np.flatnonzero((fill > 0) & (fill < capacity))
        giver = under[fill[under].argmin()]
        takers = under[under != giver]
        while bins[giver] and _give(bins, fill, lengths, capacity, giver, takers):
            pass
        if bins[giver]:
            return
        used -= 1


def _give(bins: list[list[int]], fill: np.ndarray, lengths: np.ndarray, capacity: int, giver: int, takers: np.ndarray) -> bool:
    """One improving exchange from bin ``giver``; False if there is none."""
    takers = takers[(fill[takers] >= fill[giver]) & (fill[takers] < capacity)]
    if not len(takers):
        return False
    free = capacity - fill[takers]
    items = np.concatenate([bins[b] for b in takers]).astype(np.int64)
    home = np.repeat(np.arange(len(takers)), [len(bins[b]) for b in takers])
    for x in sorted(bins[giver], key=lambda i: -lengths[i]):
        size = int(lengths[x])
        fits = np.flatnonzero(free >= size)
        if len(fits):
            return _swap(bins, fill, lengths, giver, x, takers[fits[free[fits].argmin()]], [])
        gain = size - lengths[items]
        good = np.flatnonzero((gain > 0) & (gain <= free[home]))
        if len(good):
            best = good[gain[good].argmax()]
            return _swap(bins, fill, lengths, giver, x, takers[home[best]], [int(items[best])])
        for t in np.argsort(-free).tolist():
            own = np.array(bins[takers[t]])
            gain = size - (lengths[own][:, None] + lengths[own])
            np.fill_diagonal(gain, 0)
            gain[gain > free[t]] = 0
            if gain.max() > 0:
                a, b = np.unravel_index(gain.argmax(), gain.shape)
                return _swap(bins, fill, lengths, giver, x, takers[t], [int(own[a]), int(own[b])])
    return False


def _swap(bins: list[list[int]], fill: np.ndarray, lengths: np.ndarray, giver: int, out: int, taker: int, back: list[int]) -> bool:
    bins[giver] = [i for i in bins[giver] if i != out] + back
    bins[taker] = [i for i in bins[taker] if i not in back] + [out]
    moved = lengths[out] - sum(lengths[i] for i in back)
    fill[giver] -= moved
    fill[taker] += moved
    return True


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (id, piece, start, length, ...) with ``sequence_id`` and ``offset`` in it.

    Sequences hold at most ``capacity`` tokens without gaps. Pieces are packed in groups of about
    ``GROUP``; the sequences that a group leaves with room meet those of other groups, until one
    group remains or nothing more is gained. Repeated rows are packed one by one, and so are those
    without an id. Every piece must have a length from 1 to ``capacity``. ``pieces`` has to be a stored
    table, whose rows keep their order when a lost task is run again.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("full", T.BooleanType())])
    columns = pieces.columns
    left, n, level, done = pieces, pieces.count(), 0, None
    while True:
        groups = max(1, -(-n // GROUP))
        first_id = level << 56

        def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="_group").sort_values(["length", *columns[:3]], ascending=False, ignore_index=True)
            bins = pack(rows["length"].to_numpy(), capacity)
            rows = rows.assign(sequence_id=bins).sort_values("sequence_id", kind="stable")
            sizes = rows.groupby("sequence_id")["length"]
            return rows.assign(
                offset=sizes.cumsum() - rows["length"],
                full=sizes.transform("sum") >= capacity - capacity // 64,
                sequence_id=rows["sequence_id"] + (int(key[0]) << 24) + first_id,
            )

        # The row number spreads pieces that are alike in all columns, such as those without an id.
        deal = F.pmod(F.xxhash64(*columns[:3], F.monotonically_increasing_id(), F.lit(level)), F.lit(groups))
        packed = saved(left.withColumn("_group", deal).groupBy("_group").applyInPandas(fill, schema))
        left = packed.where("not full").select(columns)
        rest = 0 if groups == 1 else left.count()
        last = -(-rest // GROUP) >= groups or not rest
        part = (packed if last else packed.where("full")).drop("full")
        done = part if done is None else done.union(part)
        if last:
            return done
        n, level = rest, level + 1
