"""Comparisons between bronze extracts: diffs, churn, quality and landing reports.

An extracts table holds many whole snapshots, one per ``extract_date``. Consecutive extracts
are neighbours in the ascending list of distinct extract dates. The list has one entry per
snapshot (months or days, never rows), so it is brought to the driver and joined back as a
small broadcast table of (extract_date, position).

Per-key summaries avoid collecting rows: ``min`` and ``max`` of a whole-row struct (NULL equals
NULL, arrays and structs compare whole) are equal exactly when a key has one distinct row, and
both aggregate partially on the map side, so hot or heavily repeated keys are pre-combined.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.compare import normalized_text
from dimkit.functions.sizing import broadcast_if_small, broadcast_rows
from dimkit.spec import TableSpec

DATE = "extract_date"


def extract_positions(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """A table of (extract_date, pos), pos counting from 0 in ascending date order; broadcast
    when the number of extracts is within the broadcast limit."""
    df = spark.createDataFrame([(d, i) for i, d in enumerate(sorted(dates))], f"{DATE} date, pos int")
    return broadcast_rows(df, len(dates))


def row_struct(df: DataFrame, exclude=()) -> Column:
    return F.struct(*[c for c in df.columns if c not in exclude])


def key_summary(extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (extract_date, non-NULL key): ``rows``, ``single`` (exactly one distinct row)
    and ``row`` (the row's columns as a struct, one of them when there are several)."""
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])
    r = row_struct(extracts)
    g = extracts.where(ok).groupBy(DATE, *spec.keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min(r).alias("row"), F.max(r).alias("__max")
    )
    return g.withColumn("single", F.col("row") == F.col("__max")).drop("__max")


def consecutive_singles(spark: SparkSession, extracts: DataFrame, spec: TableSpec, dates: list[dt.date]) -> DataFrame:
    """Keys with exactly one distinct row in two consecutive extracts: ``prev`` and ``cur`` row
    structs, with ``extract_date`` the later date."""
    pos = extract_positions(spark, dates)
    singles = key_summary(extracts, spec).where("single").join(pos, DATE).select(*spec.keys, "pos", DATE, "row")
    # A key's extracts in order (one row per extract at most): the previous one is a lag away.
    w = Window.partitionBy(*spec.keys).orderBy("pos")
    paired = singles.select(
        *spec.keys, DATE, "pos", F.col("row").alias("cur"),
        F.lag("row").over(w).alias("prev"), F.lag("pos").over(w).alias("__prev_pos"),
    )
    return paired.where(F.col("__prev_pos") == F.col("pos") - 1).select(*spec.keys, DATE, "prev", "cur")


def plan_migrations(spark, extracts: DataFrame, spec: TableSpec, dates, column: str = "plan_id") -> DataFrame:
    """Count keys moving from one value of ``column`` to another between consecutive extracts."""
    pairs = consecutive_singles(spark, extracts, spec, dates)
    moved = pairs.where(~F.col(f"prev.{column}").eqNullSafe(F.col(f"cur.{column}")))
    return moved.groupBy(
        DATE, F.col(f"prev.{column}").alias(f"from_{column}"), F.col(f"cur.{column}").alias(f"to_{column}")
    ).agg(F.count(F.lit(1)).alias("subscribers"))


def formatting_only_changes(spark, extracts: DataFrame, spec: TableSpec, dates, columns) -> DataFrame:
    """(key, later extract_date, column) where a text value changed only by case, spacing or a
    ``00``/``+`` prefix between consecutive extracts."""
    pairs = consecutive_singles(spark, extracts, spec, dates)
    hits = F.array(
        *[
            F.when(
                F.col(f"prev.{c}").isNotNull()
                & F.col(f"cur.{c}").isNotNull()
                & (F.col(f"prev.{c}") != F.col(f"cur.{c}"))
                & (normalized_text(F.col(f"prev.{c}")) == normalized_text(F.col(f"cur.{c}"))),
                F.lit(c),
            )
            for c in columns
        ]
    )
    return (
        pairs.select(*spec.keys, DATE, F.explode(hits).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def change_share(spark, extracts: DataFrame, spec: TableSpec, dates, sample_fraction: float = 1.0) -> DataFrame:
    """Share of keys whose tracked values changed between consecutive extracts, per later date.

    Only keys with exactly one distinct row in both extracts count. With ``sample_fraction``
    below 1 a deterministic hash sample of keys is used (the same keys for every date), which
    makes the estimate cheap on very large extracts.
    """
    df = extracts
    if sample_fraction < 1.0:
        buckets = 1 << 20
        h = F.pmod(F.xxhash64(*spec.keys), F.lit(buckets))
        df = df.where(h < F.lit(int(sample_fraction * buckets)))
    pairs = consecutive_singles(spark, df, spec, dates)
    differs = reduce(lambda a, b: a | b, [~F.col(f"prev.{c}").eqNullSafe(F.col(f"cur.{c}")) for c in spec.tracked])
    return pairs.groupBy(DATE).agg(F.avg(differs.cast("double")).alias("change_rate"))


def extract_diff(first: DataFrame, second: DataFrame, spec: TableSpec) -> DataFrame:
    """Key-by-key comparison of two extracts: 'added', 'removed', 'changed' (with the tracked
    columns that differ, NULL-safe) or 'ambiguous' (several distinct rows on a side). Keys equal
    in every tracked column and NULL keys are left out."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])
        r = row_struct(df)
        g = df.where(ok).groupBy(*spec.keys).agg(F.min(r).alias("__min"), F.max(r).alias("__max"))
        return g.select(*spec.keys, (F.col("__min") != F.col("__max")).alias(f"{tag}_several"), F.col("__min").alias(tag))

    j = side(first, "a").join(side(second, "b"), list(spec.keys), "full")
    diffs = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in spec.tracked]
    differing = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("a").isNull(), "added")
        .when(F.col("b").isNull(), "removed")
        .when(F.col("a_several") | F.col("b_several"), "ambiguous")
        .when(F.size(differing) > 0, "changed")
    )
    out = j.select(*spec.keys, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, with ``copies``, the number of identical rows."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


LOADABLE = "loadable"


def classify_rows(extract: DataFrame, spec: TableSpec, within=()) -> DataFrame:
    """One extract's distinct rows, each with ``reason``: 'null_key', 'conflicting_key' (its key
    has two or more distinct rows) or 'loadable'. With ``within`` (e.g. ``["extract_date"]``)
    many extracts are classified at once, each on its own.

    A key's rows meet in one shuffle, where one sort brings copies together and counts the different
    rows; sorts go to disk where memory is short, so a key may have any number of rows. NULL-key rows
    match no others and are only freed of copies.
    """
    cols, keys = extract.columns, [*within, *spec.keys]
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])
    of_key = Window.partitionBy(*keys)
    order = of_key.orderBy(*[c for c in cols if c not in keys])
    ranked = extract.where(ok).repartition(*spec.keys).select(
        "*", F.row_number().over(order).alias("__row"), F.rank().over(order).alias("__rank"), F.dense_rank().over(order).alias("__nth")
    )
    # Copies share the rank of the first of them.
    keyed = ranked.withColumn("__n", F.max("__nth").over(of_key)).where("__row = __rank").select(
        *cols, F.when(F.col("__n") > 1, "conflicting_key").otherwise(LOADABLE).alias("reason")
    )
    return keyed.unionByName(extract.where(no_key).distinct().withColumn("reason", F.lit("null_key")))


def loadable_rows(extracts: DataFrame, spec: TableSpec, path: str, limit: int = 1_000_000) -> DataFrame:
    """One row for each extract and key that has no two different rows there.

    A key seen once in an extract needs no comparison, so only keys are shuffled to find the others.
    Their rows and those with a NULL key are classified and stored at ``path`` by extract date and
    reason. If more than ``limit`` keys are repeated, which is too many for every task, all rows are.
    """
    spark, keys = extracts.sparkSession, [DATE, *spec.keys]
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    seen = extracts.where(ok).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    seen.where("__rows > 1").select(*keys).write.parquet(f"{path}_repeated")
    repeated = spark.read.schema(extracts.select(*keys).schema).parquet(f"{path}_repeated")
    few = repeated.limit(limit + 1).count() <= limit
    unsure = extracts.join(F.broadcast(repeated), keys, "left_semi").unionByName(extracts.where(~ok)) if few else extracts
    rows = classify_rows(unsure, spec, within=[DATE])
    rows.write.mode("errorifexists").partitionBy(DATE, "reason").parquet(path)
    compared = spark.read.schema(rows.schema).parquet(path).where(F.col("reason") == LOADABLE).select(*extracts.columns)
    return extracts.where(ok).join(F.broadcast(repeated), keys, "left_anti").select(*extracts.columns).unionByName(compared) if few else compared


def quarantine(extract: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split one extract's distinct rows into (loadable, quarantined).

    Quarantined: every distinct row with a NULL key ('null_key') and every distinct row of a
    key with two or more distinct rows ('conflicting_key'). Loadable: one row per other key.
    """
    rows = classify_rows(extract, spec)
    return rows.where(F.col("reason") == LOADABLE).drop("reason"), rows.where(F.col("reason") != LOADABLE)


def write_classified(extract: DataFrame, spec: TableSpec, path: str) -> tuple[DataFrame, DataFrame]:
    """Classify once and store the result partitioned by ``reason`` at ``path`` (one job); returns
    (loadable, quarantined) read back from it, so later steps do not recompute the split."""
    rows = classify_rows(extract, spec)
    rows.write.mode("errorifexists").partitionBy("reason").parquet(path)
    schema = rows.schema
    stored = extract.sparkSession.read.schema(schema).parquet(path)
    return stored.where(F.col("reason") == LOADABLE).drop("reason"), stored.where(F.col("reason") != LOADABLE)


def key_validation(extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """Per extract date: total_rows, null_key_rows, repeated_keys, conflicting_keys, accepted."""
    r = row_struct(extracts)
    per_key = extracts.groupBy(DATE, *spec.keys).agg(
        F.count(F.lit(1)).alias("rows"), (F.min(r) != F.max(r)).alias("conflict")
    )
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])
    out = per_key.groupBy(DATE).agg(
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum(F.when(null_key, F.col("rows")).otherwise(0)).cast("bigint").alias("null_key_rows"),
        F.count(F.when(~null_key & (F.col("rows") > 1), 1)).cast("bigint").alias("repeated_keys"),
        F.count(F.when(~null_key & F.col("conflict"), 1)).cast("bigint").alias("conflicting_keys"),
    )
    return out.withColumn("accepted", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0))


def rejected_dates(extracts: DataFrame, spec: TableSpec) -> list[dt.date]:
    """Extract dates holding a NULL or repeated key: one aggregation over key columns."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])
    per_key = extracts.groupBy(DATE, *spec.keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = per_key.where(null_key | (F.col("rows") > 1)).select(DATE).distinct()
    return sorted(r[0] for r in bad.collect())


def without_dates(extracts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The extracts of all other dates; the filter is pushed into the Parquet scan."""
    return extracts.where(~F.col(DATE).isin([F.lit(d) for d in dates])) if dates else extracts


def landing_report(extracts: DataFrame, landed: str = "ingested_at", late_after_hours: int = 24) -> DataFrame:
    """Per extract date: first and last landing time, rows, landing rank, whether it landed
    after a later extract (back-dated), and how many rows landed more than
    ``late_after_hours`` after its first row."""
    per_date = extracts.groupBy(DATE).agg(
        F.min(landed).alias("first_landed"), F.max(landed).alias("last_landed"), F.count(F.lit(1)).alias("row_count")
    )
    # One row per extract date, broadcast back (when its size allows) so that rows are only
    # filtered and counted per date, never shuffled by date.
    late = (
        extracts.join(broadcast_if_small(per_date.select(DATE, "first_landed")), DATE)
        .where(F.col(landed) > F.col("first_landed") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS"))
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    # Windows over the per-date table, one row per extract: a few rows in one task.
    everything = Window.orderBy("first_landed")
    later = Window.orderBy(F.col(DATE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    report = per_date.select(
        DATE,
        "first_landed",
        "last_landed",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.rank().over(everything).cast("int").alias("landing_rank"),
        F.coalesce(F.min("first_landed").over(later) < F.col("first_landed"), F.lit(False)).alias("back_dated"),
    )
    return report.join(late, DATE, "left").select(
        *report.columns, F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows")
    )


def absences(spark, extracts: DataFrame, spec: TableSpec, dates) -> DataFrame:
    """Per key, each maximal run of consecutive extracts missing it between two that have it:
    ``left_after``, ``returned_on`` and ``missed`` (extracts in the run)."""
    pos = extract_positions(spark, dates)
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])
    seen = extracts.where(ok).select(*spec.keys, DATE).distinct().join(pos, DATE)
    w = Window.partitionBy(*spec.keys).orderBy("pos")
    seen = seen.withColumn("prev_pos", F.lag("pos").over(w)).withColumn("prev_date", F.lag(DATE).over(w))
    return seen.where(F.col("pos") - F.col("prev_pos") > 1).select(
        *spec.keys,
        F.col("prev_date").alias("left_after"),
        F.col(DATE).alias("returned_on"),
        (F.col("pos") - F.col("prev_pos") - 1).cast("int").alias("missed"),
    )


def missing_keys(dimension: DataFrame, extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys open in the dimension or seen in any extract but absent from the latest extract,
    with ``last_seen``, the latest extract date that had them (NULL if none)."""
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])
    seen = extracts.where(ok).groupBy(*spec.keys).agg(F.max(DATE).alias("last_seen"))
    open_keys = dimension.where(ok & (F.col("active_flag") == 1)).select(*spec.keys).distinct()
    latest = extracts.agg(F.max(DATE)).collect()[0][0]  # one value: the latest extract date
    keys = open_keys.join(seen, list(spec.keys), "full")
    return keys.where(F.col("last_seen").isNull() | (F.col("last_seen") != F.lit(latest))).select(*spec.keys, "last_seen")
