"""Periods cut from versions: which values held on which days, and for how long.

A period covers the days from its start up to but not including its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.validity import END, START


def days_covered(versions: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value, start, end): which ``value`` each non-NULL key had on every day its versions cover.

    Where versions overlap the one with the latest start counts, then the one with the smallest value,
    NULL last. ``value`` must be a number. Periods of a key don't overlap, but neighbours may be equal.
    """
    known = versions.where(F.col(key).isNotNull() & (F.col(START) < F.col(END)))
    # The greatest of these is the version that counts.
    version = F.struct(F.col(START).alias("start"), F.col(value).isNotNull().alias("known"), (-F.col(value)).alias("value"), F.col(END).alias("end"))
    by_key = known.groupBy(key).agg(F.collect_set(version).alias("vs"))
    cuts = by_key.withColumn("cuts", F.expr("array_sort(array_union(vs.start, vs.end))"))
    best = "array_max(filter(vs, v -> v.start <= cuts[i] AND v.end > cuts[i]))"
    pieces = cuts.selectExpr(f"`{key}`", f"explode(transform(sequence(0, size(cuts) - 2), i -> struct(cuts[i] AS start, cuts[i + 1] AS end, {best} AS v))) AS p")
    return pieces.where("p.v IS NOT NULL").select(key, (-F.col("p.v.value")).alias(value), "p.start", "p.end")


def with_values_of(periods: DataFrame, versions: DataFrame, key: str, value: str) -> DataFrame:
    """``periods`` cut wherever ``value`` of their ``key`` changes in ``versions``, with that value.

    NULL on days without a version. ``versions`` are brought together to one row a key, so a key that
    many periods share can be split over tasks or broadcast by adaptive execution.
    """
    known = versions.where(F.col(key).isNotNull() & (F.col(START) < F.col(END)))
    version = F.struct(F.col(START).alias("start"), F.col(END).alias("end"), F.col(value).alias("value"))
    by_key = known.groupBy(key).agg(F.collect_list(version).alias("vs"))
    joined = periods.join(by_key, key, "left").withColumn("vs", F.expr("filter(coalesce(vs, array()), v -> v.start < end AND v.end > start)"))
    inside = "filter(array_union(vs.start, vs.end), d -> d > start AND d < end)"
    cuts = joined.withColumn("cuts", F.expr(f"array_sort(array_union(array(start, end), {inside}))"))
    held = "filter(vs, v -> v.start <= cuts[i] AND v.end > cuts[i])"
    piece = f"explode(transform(sequence(0, size(cuts) - 2), i -> struct(cuts[i] AS start, cuts[i + 1] AS end, get({held}, 0).value AS value))) AS p"
    pieces = cuts.select(*[c for c in periods.columns if c not in ("start", "end")], F.expr(piece))
    return pieces.select("*", F.col("p.value").alias(value), "p.start", "p.end").drop("p")


def held_together(versions: DataFrame, persons: DataFrame, key: str, value: str) -> DataFrame:
    """(person_id, lines, start, end): the different (key, value) pairs that each person held, day by day.

    ``persons`` names the person (``person``) of each ``key`` that belongs to one with several; every other
    non-NULL key is a person of its own. Days on which a person held nothing are left out.
    """
    known = versions.where(F.col(key).isNotNull() & (F.col(START) < F.col(END)))
    owned = known.join(persons.withColumnRenamed("key", key), key, "left").withColumn("person_id", F.coalesce("person", key))
    line = F.struct(F.col(START).alias("start"), F.col(END).alias("end"), F.struct(key, value).alias("line"))
    cuts = owned.groupBy("person_id").agg(F.collect_set(line).alias("vs")).withColumn("cuts", F.expr("array_sort(array_union(vs.start, vs.end))"))
    lines = "array_sort(array_distinct(transform(filter(vs, v -> v.start <= cuts[i] AND v.end > cuts[i]), v -> v.line)))"
    piece = f"explode(transform(sequence(0, size(cuts) - 2), i -> struct({lines} AS lines, cuts[i] AS start, cuts[i + 1] AS end))) AS p"
    return cuts.selectExpr("person_id", piece).select("person_id", "p.*").where("size(lines) > 0")


def merged(periods: DataFrame, key: str) -> DataFrame:
    """One row for each longest run of adjoining periods of a key that are equal in all other columns."""
    values = [c for c in periods.columns if c not in (key, "start", "end")]
    order = Window.partitionBy(key).orderBy("start")
    this, last = F.struct("start", *values), F.struct("end", *values)
    begins = periods.withColumn("__new", (~F.lag(last).over(order).eqNullSafe(this)).cast("int"))
    runs = begins.withColumn("__run", F.sum("__new").over(order))
    return runs.groupBy(key, "__run", *values).agg(F.min("start").alias("period_start"), F.max("end").alias("period_end")).drop("__run")


def peak_counts(versions: DataFrame, key: str, group: str) -> DataFrame:
    """(group, peak, first day): the most different keys that each group had on one day.

    Comings and goings are added up for each group and day before the days of a group are brought
    together, so a group with very many keys has no more rows than days.
    """
    known = versions.where(F.col(key).isNotNull() & (F.col(START) < F.col(END))).select(group, key, START, END)
    order = Window.partitionBy(group, key).orderBy(START, END)
    covered = F.max(END).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # What overlaps earlier versions of the same key doesn't count again.
    own = known.withColumn("__from", F.greatest(START, covered)).where(F.col("__from") < F.col(END))
    moves = F.explode(F.array(F.struct(F.col("__from").alias("day"), F.lit(1).alias("n")), F.struct(F.col(END).alias("day"), F.lit(-1).alias("n"))))
    days = own.select(group, moves.alias("m")).groupBy(group, "m.day").agg(F.sum("m.n").alias("n"))
    present = days.select(group, "day", F.sum("n").over(Window.partitionBy(group).orderBy("day")).alias("present"))
    peak = present.groupBy(group).agg(F.max("present").alias("peak"), F.min_by("day", F.struct(-F.col("present"), "day")).alias("first_day"))
    return peak
