"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.sizing import broadcast_if_small
from dimkit.llm.frames import column, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose fractions one task row pairs up before it passes on the rest.
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Per source its documents' total size and the size it should have in the mix.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. A source gets at most ``most`` times its size; what it can't take goes to the others
    by weight. That is one common level of size per weight, found by going through the sources
    in the order in which they fill up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    size_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * most)
        .withColumn("turn", F.row_number().over(by_room))
        .withColumn("level", size_left / weight_left)
        .withColumn("open", F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct("turn", "level")))
        .withColumn("level", F.min("open").over(everything).getField("level"))
        .withColumn("target", F.least(F.col("room").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "place", "documents", "source_size", "target")
    )


def mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """How often each document enters a mix in which every source comes near its target size.

    Returns a row per input row: ``id_col``, the columns named in ``carry``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``copies`` (0 to ``most``). Every document of a source should be taken
    target / source_size times. Whole copies are taken as they are; the fractions are rounded in
    pairs: size moves at random from one document to the other until one of them needs no
    rounding, and the other goes on to the next pair. A pair keeps its total size, so a source
    misses its target by less than one document. Rows are paired in groups of ``FAN_IN``, and
    what a group leaves over is paired on the next level, as in a reduction tree.

    Chance comes from hashes of ids and ``seed``: reruns agree. Texts without words (null ones
    too) are never taken. Null sources are one source. Repeated rows are separate documents.
    """
    sizes = saved(
        docs.select(
            column(id_col).alias("id"), column(source_col).alias("source"),
            F.coalesce(F.regexp_count(column(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.struct(F.lit(0).alias("_"), *[column(c) for c in carry]).alias("carry"),
        )
    )
    targets = saved(source_targets(sizes, weights, most))
    ratio = F.col("target") / F.col("source_size")
    rows = saved(
        sizes.join(broadcast_if_small(targets), sizes.source.eqNullSafe(targets.source)).drop("source")
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(ratio)).otherwise(0))
        .withColumn("part", F.when(F.col("size") > 0, ratio - F.col("whole")).otherwise(0.0))
        .withColumn("row", F.monotonically_increasing_id())
    )
    drawn = _rounded(rows.where("part > 0"), seed)
    return rows.join(drawn, "row", "left").select(
        F.col("id").alias(id_col), *[F.col("carry").getField(c).alias(c) for c in carry], "size", "source_size", "target",
        (F.col("whole") + F.coalesce("taken", F.lit(0))).cast("int").alias("copies"),
    )


def _rounded(rows: DataFrame, seed: int) -> DataFrame:
    """(row, taken: 0 or 1) for every row, by rounding ``part`` within each source (``place``)."""
    items = rows.select(
        "place", F.col("documents").alias("n"),
        F.struct(F.col("size").cast("double").alias("size"), F.xxhash64("id", "size", F.lit(seed)).alias("chance"), "row", "part").alias("item"),
    )
    most = items.agg(F.max("n")).first()[0] or 0
    settled = []
    while most > 0:
        groups = F.ceil(F.col("n") / FAN_IN)
        paired = saved(
            items.groupBy("place", groups.alias("n"), F.pmod(F.xxhash64("item.chance", F.lit(len(settled))), groups).alias("group"))
            .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
            .select("place", "n", _paired(F.col("items")).alias("state"))
        )
        settled.append(paired.select(F.inline("state.settled")))
        items = paired.select("place", "n", F.col("state.held").alias("item"))
        most = 0 if most <= FAN_IN else -(-most // FAN_IN)
    last = items.select("item.row", (_uniform(F.col("item.chance")) < F.col("item.part")).cast("int").alias("taken"))
    for part in settled:
        last = last.union(part)
    return last


def _uniform(*seeds: Column) -> Column:
    """A number from 0 up to 1 that depends on the seeds only."""
    return F.pmod(F.xxhash64(*seeds, F.lit("uniform")), F.lit(1 << 52)) / float(1 << 52)


def _paired(items: Column) -> Column:
    """Fold a group's items into one ``held`` item and the ``settled`` rest (row, taken).

    The held item meets each item in turn, from the largest to the smallest, so that what is left
    over is small. It gains or loses size against it, at random so that
    neither's expected part changes, up to the first point where one of the two is 0 or 1.
    """

    def meet(state: Column, new: Column) -> Column:
        held = state.held
        gain = F.least(held["size"] * (1 - held.part), new["size"] * new.part)
        loss = F.least(held["size"] * held.part, new["size"] * (1 - new.part))
        moved = F.when(_uniform(held.chance, new.chance) * (gain + loss) < loss, gain).otherwise(-loss)
        return F.transform(F.array(moved), lambda size: F.struct(
            _with_part(held, held.part + size / held["size"]).alias("a"),
            _with_part(new, new.part - size / new["size"]).alias("b"),
        ))[0]

    def off(item: Column) -> Column:
        return F.abs(item.part - F.round(item.part))

    def settle(state: Column, new: Column) -> Column:
        def choose(pair: Column) -> Column:
            first = off(pair.a) <= off(pair.b)
            done, held = F.when(first, pair.a).otherwise(pair.b), F.when(first, pair.b).otherwise(pair.a)
            taken = F.struct(done.row.alias("row"), F.round(done.part).cast("int").alias("taken"))
            return F.struct(held.alias("held"), F.concat(state.settled, F.array(taken)).alias("settled"))

        return F.transform(F.array(meet(state, new)), choose)[0]

    start = F.struct(items[0].alias("held"), F.expr("cast(array() as array<struct<row: bigint, taken: int>>)").alias("settled"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, settle)


def _with_part(item: Column, part: Column) -> Column:
    return F.struct(item["size"].alias("size"), item.chance.alias("chance"), item.row.alias("row"), part.alias("part"))
