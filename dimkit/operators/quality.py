"""Data-quality checks on extracts: duplicate people under different keys, and anomalous extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.text import fold_text
from dimkit.operators.extracts import extract_positions

DATE = "extract_date"


def identity_signatures(df: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Distinct (key, evidence, signature) rows.

    Evidence: the e-mail address ('email'); the folded full name with the e-mail's local part,
    which catches one person registered under another mail domain ('name_mailbox'); and the
    folded full name with folded street and postcode ('name_address'). Case, spacing,
    punctuation, accents and Cyrillic script are folded away; NULL or empty parts give no
    signature."""
    name = fold_text(F.col("full_name"))
    email = F.lower(F.trim(F.col("email")))
    street = fold_text(F.col("address.street"))
    postcode = fold_text(F.col("address.postcode"))
    by_email = F.when(email.isNotNull() & (email != ""), email)
    local = F.substring_index(email, "@", 1)
    by_mailbox = F.when(name.isNotNull() & local.isNotNull() & (local != ""), F.concat_ws("|", name, local))
    by_address = F.when(
        name.isNotNull() & street.isNotNull() & postcode.isNotNull(), F.concat_ws("|", name, street, postcode)
    )
    sigs = F.array(
        F.struct(F.lit("email").alias("evidence"), by_email.alias("signature")),
        F.struct(F.lit("name_mailbox").alias("evidence"), by_mailbox.alias("signature")),
        F.struct(F.lit("name_address").alias("evidence"), by_address.alias("signature")),
    )
    rows = df.where(F.col(key).isNotNull()).select(key, F.explode(sigs).alias("s"))
    return rows.select(key, "s.evidence", "s.signature").where(F.col("signature").isNotNull()).distinct()


def duplicate_groups(df: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Keys that share an identity signature with another key.

    One row per (key, evidence, group): ``group_key`` is the smallest key sharing the signature
    and ``group_size`` the number of keys sharing it. Groups are found by aggregating per
    signature (partial aggregation, no pairs are formed), so a signature shared by very many keys
    costs one row per key.
    """
    sigs = identity_signatures(df, key)
    groups = sigs.groupBy("evidence", "signature").agg(
        F.min(key).alias("group_key"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") > 1)
    return sigs.join(groups, ["evidence", "signature"]).select(key, "evidence", "group_key", "group_size").distinct()


def extract_metrics(extracts: DataFrame, keys, tracked, landed: str = "ingested_at") -> DataFrame:
    """Per extract date: volume and change measures that a healthy extract keeps stable.

    rows, keys, null-key share, repeated-key share, landing delay in hours, and, against the
    previous extract (keys with one row in both), the shares of new, missing and changed keys.
    """
    keys = list(keys)
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    r = F.struct(*tracked)
    per_key = extracts.where(ok).groupBy(DATE, *keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(r).alias("r"), F.max(r).alias("r2")
    )
    volume = extracts.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((~ok).cast("double")).alias("null_key_share"),
        F.max(F.expr(f"timestampdiff(SECOND, CAST({DATE} AS TIMESTAMP_NTZ), {landed})") / 3600.0).alias("landing_delay_hours"),
    )
    keyed = per_key.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("keys"), F.avg((F.col("n") > 1).cast("double")).alias("repeated_key_share")
    )
    dates = [r[0] for r in extracts.select(DATE).where(F.col(DATE).isNotNull()).distinct().orderBy(DATE).collect()]
    pos = extract_positions(extracts.sparkSession, dates)
    single = per_key.where(F.col("r") == F.col("r2")).join(pos, DATE).select(*keys, DATE, "pos", "r")
    prev = single.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("r").alias("p"))
    j = single.join(prev, [*keys, "pos"], "full").join(pos.withColumnRenamed(DATE, "__d"), "pos")
    churn = j.where(F.col("pos") > 0).groupBy(F.col("__d").alias(DATE)).agg(
        F.avg(F.col("p").isNull().cast("double")).alias("new_key_share"),
        F.avg(F.col("r").isNull().cast("double")).alias("missing_key_share"),
        F.avg((F.col("p").isNotNull() & F.col("r").isNotNull() & ~F.col("p").eqNullSafe(F.col("r"))).cast("double")).alias(
            "changed_key_share"
        ),
    )
    return volume.join(keyed, DATE, "left").join(churn, DATE, "left")


METRICS = (
    "rows", "keys", "null_key_share", "repeated_key_share", "landing_delay_hours",
    "new_key_share", "missing_key_share", "changed_key_share",
)


def _median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.ceil((n + 1) / 2).cast("int"))
    return (lo + hi) / 2


def flag_anomalies(metrics: DataFrame, table_name: str, threshold: float = 3.5, min_history: int = 3) -> DataFrame:
    """Score each extract's metrics against the extracts before it (robust z-score).

    The norm of a metric is the median of its earlier values and the scale their median absolute
    deviation, floored so that a perfectly stable history does not flag noise: at 5% of the
    median, at 0.02 (shares), and for counts at the square root of the median (counting noise). An extract is anomalous on a metric when ``|value - median| / (1.4826 * MAD)``
    exceeds ``threshold``. Extracts with fewer than ``min_history`` earlier values are not
    judged. The history of a metric is one value per extract, so the window holds few rows.
    """
    long = metrics.select(
        DATE, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("m")
    ).select(DATE, "m.metric", "m.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    hist = long.withColumn("__h", F.collect_list("value").over(w))
    med = _median(F.col("__h"))
    hist = hist.withColumn("baseline", F.when(F.size("__h") > 0, med))
    mad = _median(F.transform(F.col("__h"), lambda x: F.abs(x - F.col("baseline"))))
    counting = F.when(F.col("metric").isin("rows", "keys"), F.sqrt(F.abs(F.col("baseline")))).otherwise(F.lit(0.0))
    scale = F.greatest(1.4826 * mad, F.abs(F.col("baseline")) * 0.05, F.lit(0.02), counting)
    scored = hist.withColumn("score", F.when(F.size("__h") >= min_history, (F.col("value") - F.col("baseline")) / scale))
    return scored.select(
        F.lit(table_name).alias("table_name"),
        DATE,
        "metric",
        "value",
        "baseline",
        "score",
        F.coalesce(F.abs(F.col("score")) > threshold, F.lit(False)).alias("is_anomaly"),
    )
