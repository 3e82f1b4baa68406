"""Token ids in training order: fixed-stride binary shards that can be read from any point."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from dimkit.llm.frames import column, stored
from dimkit.llm.token_ids import release_tokenizers, word_tokenizer
from dimkit.llm.words import slices

ROUNDS = 4


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` in a permutation of 0..n-1 that depends on ``key``.

    A Feistel network permutes the numbers of an even count of bits; one that falls outside
    0..n-1 goes through it again until it falls inside (cycle walking). So no task needs to know
    where another's sequences go.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(xxh64_intdigest(f"{key}:{i}".encode())) for i in range(ROUNDS)]
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[outside] = (left << half) | right
        outside = out >= n
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Documents one after another as sequences of ``length`` 16-bit ids.

    Each document is followed by ``end_id``, and so is each sequence: ``length`` - 1 ids of the
    stream, then ``end_id``. The last sequence of a task is filled up with it. ``tokens`` holds the
    ids without that last one, compressed; ``doc_ids`` the documents with ids in the sequence.
    """
    stride = length - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, press = word_tokenizer(tokenizer), zstandard.ZstdCompressor(3)
        ids, owner = np.zeros(0, "<u2"), np.zeros(0, np.int64)

        def rows(n: int) -> pa.RecordBatch:
            parts = [slice(i * stride, (i + 1) * stride) for i in range(n)]
            return pa.record_batch(
                [pa.array([press.compress(ids[p].tobytes()) for p in parts], pa.binary()), pa.array([np.unique(owner[p]) for p in parts], pa.list_(pa.int64()))],
                ["tokens", "doc_ids"],
            )

        for batch in slices(batches, "text", 1 << 20):
            found, first = words.encode(batch.column("text"))
            if len(found) and found.max() > 0xFFFF:
                raise ValueError("the tokenizer has ids that don't fit 16 bits")
            own = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), np.diff(first) + 1)
            ids = np.concatenate([ids, np.insert(found, first[1:], end_id).astype("<u2")])
            owner = np.concatenate([owner, own])
            full = len(ids) // stride
            yield rows(full)
            ids, owner = ids[full * stride :], owner[full * stride :]
        if len(ids):
            ids = np.concatenate([ids, np.full(stride - len(ids), end_id, "<u2")])
            yield rows(1)

    rows = docs.select(F.coalesce(column(id_col).cast("long"), F.lit(-1)).alias("id"), column(text_col).alias("text"))
    return rows.mapInArrow(cut, "tokens binary, doc_ids array<long>")


def write_shards(sequences: DataFrame, folder: str, end_id: int, per_shard: int = 4096, key: int = 0) -> DataFrame:
    """Write every sequence at its place in training order; return (slot, doc_ids).

    The sequence of slot s lies in folder ``shard=<s // per_shard>``, at (s % per_shard) times the
    sequence's bytes, so a reader can start or resume at any slot. Sequences are dealt by ranges
    of shards and sorted by slot. Spark's own writer commits the files; each sequence's last id,
    always ``end_id``, is the separator it puts after each record.
    """
    kept = stored(sequences.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sequences")
    counts = {r.task: r["count"] for r in kept.groupBy("task").count().collect()}  # one per task
    before = np.concatenate([[0], np.cumsum([counts[t] for t in sorted(counts)])])
    start, n = dict(zip(sorted(counts), before.tolist())), int(before[-1])

    @F.arrow_udf(T.LongType())
    def slot(tasks: pa.Array, rows: pa.Array) -> pa.Array:
        release_tokenizers()
        first = np.array([start[t] for t in tasks.to_pylist()], np.int64)
        return pa.array(permuted(first + (rows.to_numpy() & ((1 << 33) - 1)), n, key))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                some = batch.slice(part, 256)
                yield pa.record_batch([some.column("shard"), pa.array(map(expand.decompress, some.column("tokens").to_pylist()), pa.binary())], ["shard", "ids"])

    # Else a join on the slot computes it twice for each row, in two Python workers at once.
    placed = kept.withColumn("slot", slot.asNondeterministic()("task", "row"))
    ordered = placed.select("slot", F.expr(f"slot div {per_shard}").alias("shard"), "tokens").repartitionByRange("shard").sortWithinPartitions("shard", "slot")
    (
        ordered.mapInArrow(unpack, "shard long, ids binary").select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard").option("encoding", "ISO-8859-1").option("lineSep", end_id.to_bytes(2, "little").decode("latin-1")).text(folder)
    )
    return placed.select("slot", "doc_ids")


def read_shards(spark: SparkSession, folder: str, length: int, per_shard: int = 4096, first_slot: int = 0) -> DataFrame:
    """(slot, ids) of the sequences of ``length`` ids in the shards of ``folder``, from ``first_slot`` on.

    ``ids`` are little-endian 16-bit numbers. Earlier shards aren't opened, so reading can resume anywhere.
    """
    size = 2 * length
    files = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= first_slot // per_shard)
    # In two steps, because every cut copies all that it cuts from.
    part = f"struct(bigint(shard) * {per_shard} + i * 64 AS slot, substring(content, i * {64 * size} + 1, {64 * size}) AS content)"
    parts = files.selectExpr(f"inline(transform(sequence(0, int((length(content) - 1) / {64 * size})), i -> {part}))")
    record = f"struct(slot + i AS slot, substring(content, i * {size} + 1, {size}) AS ids)"
    records = parts.selectExpr(f"inline(transform(sequence(0, int(length(content) / {size}) - 1), i -> {record}))")
    return records.where(F.col("slot") >= first_slot)
