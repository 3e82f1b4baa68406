"""Near-duplicate texts by SimHash, with fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from dimkit.llm.components import Forest, connected_components
from dimkit.llm.frames import column, saved, spread_join

#: Fingerprints in a tile. Two tiles are compared in one go.
TILE = 1 << 14
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; A-Z are lower-cased, a null text is empty.

    Bit i is set if it is set in more than half of the shingles' hashes, repeats included. A text
    with fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words)) - 1
    pieces = [whole[a:b] for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("id"), found.view(np.int64)], ["id", "fingerprint"])

    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(compute, schema)


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint`` that connect the same groups as all
    pairs at ``distance`` or fewer differing bits would.

    Fingerprints are put in tiles of one population count each. Tile pairs whose counts differ by
    more than ``distance`` can hold no link and are skipped; all others are compared in full.
    """
    values = saved(prints.select("fingerprint").distinct().withColumn("ones", F.bit_count("fingerprint")))
    per_count = {r.ones: -(-r["count"] // TILE) for r in values.groupBy("ones").count().collect()}  # 65 rows at most
    if not per_count:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    tiles_of = F.create_map(*[F.lit(v) for item in per_count.items() for v in item])
    tiles = saved(
        values.groupBy("ones", F.pmod(F.xxhash64("fingerprint"), tiles_of[F.col("ones")]).alias("part"))
        .agg(F.collect_list("fingerprint").alias("values"))
    )
    ids = tiles.select(F.struct("ones", "part").alias("a"), F.explode(F.sequence("ones", F.col("ones") + distance)).alias("near"))
    pairs = ids.join(tiles.select(F.struct("ones", "part").alias("b"), F.col("ones").alias("near")), "near").where("a <= b")
    work = (
        pairs.join(tiles.select(F.struct("ones", "part").alias("a"), F.col("values").alias("left")), "a")
        .join(tiles.select(F.struct("ones", "part").alias("b"), F.col("values").alias("right")), "b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.asarray(x.values).view(np.uint64) for x in (left, right))
                both, forest = np.concatenate([a, b]), Forest(len(a) + len(b))
                for i in range(0, len(a), 16):
                    near = np.bitwise_count(a[i : i + 16, None] ^ b) <= distance
                    if near.any():
                        x, y = np.nonzero(near)
                        forest.add(x + i, y + len(a))
                x, y = (both[p].view(np.int64) for p in forest.links())
                yield pa.record_batch([x, y], ["a", "b"])

    return work.select("left", "right").mapInArrow(compare, "a long, b long").where("a <> b")


def simhash_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row.

    Rows whose fingerprints differ in ``distance`` or fewer bits are linked; ``component_id`` is
    the smallest id reachable over links, the row's own included. Null and empty texts share
    fingerprint 0 and are linked like any other. Null ids are never the smallest; a group with
    no other ids has a null component. Repeated rows are linked and each returned.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle))
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(close_fingerprints(rows, distance))
    joined = smallest.join(groups, smallest.fingerprint == groups.node, "left").withColumn("root", F.coalesce("component", "fingerprint"))
    firsts = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = spread_join(joined.select("fingerprint", "root"), firsts, "root", F.col("fingerprint"))
    return spread_join(rows, named.select("fingerprint", "component_id"), "fingerprint", F.col("id")).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
