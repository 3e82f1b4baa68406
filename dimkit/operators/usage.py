"""Usage facts against the subscriber dimension: de-duplication and version attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.validity import END, START


def latest_per_event(events: DataFrame, key: str = "event_id", order: str = "received_ts") -> DataFrame:
    """One row per event: the row with the greatest ``order`` value (identical repeats collapse).

    ``max_by`` aggregates partially on the map side, so an event re-sent many times is
    combined before the shuffle.
    """
    others = [c for c in events.columns if c != key]
    picked = events.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def attribute_to_versions(
    events: DataFrame,
    dimension: DataFrame,
    key: str = "subscriber_id",
    event_id: str = "event_id",
    ts: str = "event_ts",
    carry=("plan_id", "account_id"),
) -> DataFrame:
    """Attach each event to the version of its key valid on the event's date.

    Candidates are the key's versions with start <= date(ts) < end; the one with the latest
    start wins, then the smallest value of each ``carry`` column in order. Events with a NULL
    key or no candidate keep NULL in the carried columns. The join is an equi-join on the key
    with the interval test as a join condition; NULL-key events bypass it. The winner is picked
    in a window partitioned by (key, event), which reuses the join's partitioning.
    """
    versions = dimension.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.col(START).alias("__start"), F.col(END).alias("__end"), *[F.col(c).alias("__" + c) for c in carry]
    )
    keyed = events.where(F.col(key).isNotNull())
    day = F.to_date(F.col(ts))
    cond = (keyed[key] == versions["__k"]) & (versions["__start"] <= day) & (day < versions["__end"])
    j = keyed.join(versions, cond, "left")
    w = Window.partitionBy(key, event_id).orderBy(F.col("__start").desc_nulls_last(), *[F.col("__" + c).asc_nulls_last() for c in carry])
    best = j.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    out_cols = [*events.columns]
    attributed = best.select(*out_cols, *[F.col("__" + c).alias(c) for c in carry], F.col("__start").alias(START))
    unkeyed = events.where(F.col(key).isNull()).select(
        *out_cols,
        *[F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in carry],
        F.lit(None).cast("date").alias(START),
    )
    return attributed.unionByName(unkeyed)


def daily_totals(attributed: DataFrame, ts: str = "event_ts", by=("plan_id", "event_type")) -> DataFrame:
    """Per usage date and ``by`` columns: events, units and the exact sum of charges."""
    return attributed.groupBy(F.to_date(F.col(ts)).alias("usage_date"), *by).agg(
        F.count(F.lit(1)).alias("events"), F.sum("units").alias("units"), F.sum("charge").alias("charge")
    )


def monthly_totals(attributed: DataFrame, ts: str = "event_ts", by=("account_id", "event_type")) -> DataFrame:
    """Per usage month (first day) and ``by`` columns: events, units and the exact sum of charges.

    Grouping keys such as a billing account can be very uneven (one account may hold a large
    share of all events); the sums are combined per task before the shuffle, so a hot group
    costs one row per task.
    """
    return attributed.groupBy(F.trunc(F.to_date(F.col(ts)), "month").alias("usage_month"), *by).agg(
        F.count(F.lit(1)).alias("events"), F.sum("units").alias("units"), F.sum("charge").alias("charge")
    )


def plan_mix(open_versions: DataFrame, group: str = "account_id", item: str = "plan_id", key: str = "subscriber_id") -> DataFrame:
    """Distinct keys per (group, item), and their share of the group's distinct keys.

    Both distinct counts first group by the key as well, so a group holding a large share of
    all keys is spread over many tasks before its final count.
    """
    rows = open_versions.where(F.col(key).isNotNull())
    per_item = rows.groupBy(group, item).agg(F.countDistinct(key).alias("subscribers"))
    per_group = rows.groupBy(group).agg(F.countDistinct(key).alias("__total"))
    return per_item.join(per_group, group, "inner").select(
        group, item, "subscribers", (F.col("subscribers") / F.col("__total")).alias("share")
    )
