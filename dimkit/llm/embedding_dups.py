"""Near-duplicate embeddings by counting collisions on many one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.components import Forest, connected_components
from dimkit.llm.frames import column, saved, spread_join

#: Vectors in a tile, neighbours on the first projection.
TILE = 2048
PROJECTIONS = 12
#: Half a window around a query's value, in standard deviations of the difference between two
#: vectors just similar enough. 99.73 % of such pairs lie within 3.
WINDOW, WITHIN = 3.0, 0.9973
#: Window on the first projection, by which tiles are matched; it misses one pair in a million.
TILE_WINDOW = 5.0
RECALL = 0.999


def directions(size: int) -> np.ndarray:
    """The unit vectors to project on, the same in every task."""
    drawn = np.random.default_rng(size).standard_normal((PROJECTIONS, size))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def allowed_misses(recall: float = RECALL) -> int:
    """On how many projections a pair may lie outside the window for this recall."""
    found, misses = WITHIN**PROJECTIONS, 0
    while found < recall:
        misses += 1
        found += comb(PROJECTIONS, misses) * (1 - WITHIN) ** misses * WITHIN ** (PROJECTIONS - misses)
    return misses


def _units(flat: np.ndarray, n: int) -> np.ndarray:
    rows = flat.astype(np.float64).reshape(n, -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of unit vectors of ``a`` and ``b`` with at least this cosine, in parts.

    On each projection a vector of ``a`` opens a window; ``b``'s vectors in enough windows are
    verified in double precision.
    """
    to = directions(a.shape[1])
    half = WINDOW * sqrt(2 - 2 * cosine) / sqrt(a.shape[1])
    misses, pa_, pb = allowed_misses(), (a @ to.T).astype(np.float32).T, (b @ to.T).astype(np.float32).T
    first = 4
    for start in range(0, len(a), 64):
        rows = slice(start, start + 64)
        missed = np.zeros((len(a[rows]), len(b)), np.int8)
        for k in range(first):
            missed += np.abs(pa_[k, rows, None] - pb[k]) > half
        i, j = np.nonzero(missed <= misses)
        missed, i = missed[i, j], i + start
        for k in range(first, PROJECTIONS):
            missed = missed + (np.abs(pa_[k, i] - pb[k, j]) > half)
            near = missed <= misses
            missed, i, j = missed[near], i[near], j[near]
        for part in range(0, len(i), 1 << 14):
            x, y = i[part : part + (1 << 14)], j[part : part + (1 << 14)]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            if near.any():
                yield x[near], y[near]


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float = 0.98) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every row.

    Rows with equal labels and a cosine of ``cosine`` or more are linked; ``n_links`` counts a
    row's direct links, ``component_id`` is the smallest id it reaches, and a row is ``kept`` if
    that is its own. A pair just similar enough is found with a probability of ``RECALL``, a closer
    one nearly always; no pair below is linked. Null labels and vectors, and vectors that are
    empty, zero or hold null or non-finite values link with nothing. Vectors of different length
    don't link.

    Equal vectors are compared as one. The others are sorted by their first projection and cut
    into tiles; each pair of tiles within reach is compared in one task, which returns counts and
    the fewest links that connect the same groups, however dense they are.
    """
    usable = f"label is not null and forall(vector, x -> x is not null and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)"
    rows = vectors.select(
        column(id_col).alias("id"), column(label_col).alias("label"), column(vector_col).alias("vector")
    ).select("id", F.expr(f"if({usable}, struct(label, vector), null)").alias("key"))
    classes = saved(
        rows.where("key is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tiles = saved(_tiles(classes))
    ends = tiles.select("tile", "label", "size", "low", "high")
    reach = TILE_WINDOW * sqrt(2 - 2 * cosine)
    pairs = ends.alias("a").join(ends.alias("b"), ["label", "size"]).where(
        f"a.tile <= b.tile and a.low - b.high <= {reach} / sqrt(size) and b.low - a.high <= {reach} / sqrt(size)"
    ).select(F.col("a.tile").alias("left"), F.col("b.tile").alias("right"))
    content = F.struct("nodes", "counts", "vectors")
    work = pairs.join(tiles.select(F.col("tile").alias("left"), content.alias("a")), "left").join(
        tiles.select(F.col("tile").alias("right"), content.alias("b")), "right"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(batch.column("a"), batch.column("b"), batch.column("same")):
                (nodes, n, a), (others, m, b) = ([np.asarray(t[f].values) for f in ("nodes", "counts", "vectors")] for t in (left, right))
                forest, links = Forest(len(n) + len(m)), np.zeros(len(n) + len(m), np.int64)
                for i, j in similar_pairs(_units(a, len(n)), _units(b, len(m)), cosine):
                    if same.as_py():
                        i, j = i[i < j], j[i < j]
                    forest.add(i, j + len(n))
                    np.add.at(links, i, m[j])
                    np.add.at(links, j + len(n), n[i])
                both, (x, y), linked = np.concatenate([nodes, others]), forest.links(), np.flatnonzero(links)
                yield pa.record_batch([both[x], both[y], np.zeros(len(x), np.int64)], ["a", "b", "links"])
                yield pa.record_batch([both[linked], both[linked], links[linked]], ["a", "b", "links"])

    found = saved(work.select("a", "b", (F.col("left") == F.col("right")).alias("same")).mapInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = classes.select("node", "first").join(connected_components(found.select("a", "b")), "node", "left").withColumn(
        "root", F.coalesce("component", "node")
    )
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = spread_join(groups.select("node", "root"), smallest, "root", F.col("node")).join(links, "node", "left")
    answers = classes.join(named, "node").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    return spread_join(rows, answers, "key", F.col("id")).select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", column(id_col).eqNullSafe(F.col("component_id")))


def _tiles(classes: DataFrame) -> DataFrame:
    """Runs of up to ``TILE`` vectors in the order of label, length and first projection."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.array([float((_units(v.values.to_numpy(), 1) @ directions(len(v))[0])[0]) for v in batch.column("vector")])
            yield batch.append_column("at", pa.array(at, pa.float64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, size, at = (batch.column(c).to_numpy() for c in ("label", "size", "at"))
            group = np.flatnonzero((np.diff(label) != 0) | (np.diff(size) != 0)) + 1
            for start, end in zip([0, *group], [*group, len(label)]):
                for i in range(start, end, TILE):
                    part = batch.slice(i, min(TILE, end - i))
                    lists = [pa.array([part.column(c).to_numpy()]) for c in ("node", "n")]
                    flat = part.column("vector").flatten().to_numpy().astype(np.float64)
                    last = i + part.num_rows - 1
                    yield pa.record_batch([label[i : i + 1], size[i : i + 1], at[i : i + 1], at[last : last + 1], *lists, pa.array([flat])], ["label", "size", "low", "high", "nodes", "counts", "vectors"])

    rows = classes.select("node", "n", F.col("key.label").cast("long").alias("label"), F.size("key.vector").alias("size"), "key.vector")
    projected = rows.mapInArrow(project, f"node long, n long, label long, size int, vector {rows.schema['vector'].dataType.simpleString()}, at double")
    order = ["label", "size", "at", "node"]
    shape = "label long, size int, low double, high double, nodes array<long>, counts array<long>, vectors array<double>"
    return saved(projected).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, shape).withColumn(
        "tile", F.monotonically_increasing_id()
    )
