"""Jobs that learn from the data rather than restate it: duplicate people, anomalous extracts,
likely plan or status changes, and a repaired history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkit.operators import quality as Q
from dimkit.operators.change_ranking import rank_changes
from dimkit.operators.persons import person_pairs
from dimkit.operators.propensity import change_propensity
from dimkit.plans.tables import MIGRATED_LINE_MONTHS, MIGRATED_LINES, PLAN_EXTRACTS, SUBSCRIBER_EXTRACTS, SUBSCRIBER_HISTORY, extract_dates, table
from dimkit.session import checkpoint_dir
from dimkit.spec import PLAN_HISTORY, SUBSCRIBER


def duplicate_subscriber_matching(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber keys sharing a folded e-mail address, or a folded name with street and postcode,
    with another key, over every extract row: (subscriber_id, evidence, group_key, group_size)."""
    return Q.duplicate_groups(table(spark, root, SUBSCRIBER_EXTRACTS))


def duplicate_subscriber_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of keys that denote one person, among lines taken over from another brand and subscribers."""
    columns = ["subscriber_id", "full_name", "email", "address"]
    records = table(spark, root, MIGRATED_LINES).select(*columns).unionByName(table(spark, root, SUBSCRIBER_EXTRACTS).select(*columns))
    return person_pairs(records, "subscriber_id").withColumnsRenamed({"key_1": "subscriber_id_1", "key_2": "subscriber_id_2"})


def extract_anomaly_detection(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Per extract of the subscriber and plan tables and per health metric: its value, the norm
    learned from the earlier extracts, a robust z-score and whether it is anomalous."""
    sub = table(spark, root, SUBSCRIBER_EXTRACTS)
    plan = table(spark, root, PLAN_EXTRACTS)
    a = Q.flag_anomalies(Q.extract_metrics(sub, SUBSCRIBER.keys, SUBSCRIBER.tracked), SUBSCRIBER_EXTRACTS, threshold)
    b = Q.flag_anomalies(Q.extract_metrics(plan, PLAN_HISTORY.keys, PLAN_HISTORY.tracked), PLAN_EXTRACTS, threshold)
    return a.unionByName(b)


def change_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each subscriber of the latest extract changes plan or status next, from a
    model trained on earlier extract-to-extract changes and the stored version history."""
    ex = table(spark, root, SUBSCRIBER_EXTRACTS)
    return change_propensity(spark, ex, table(spark, root, SUBSCRIBER_HISTORY), SUBSCRIBER, extract_dates(ex))


def change_propensity_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Which lines changed plan or status in the latest month, and how likely a model of the months before
    held that. The log tells how well it ranked them."""
    checkpoint_dir(spark)
    months = table(spark, root, MIGRATED_LINE_MONTHS)
    return rank_changes(months, "subscriber_id", extract_dates(months))
