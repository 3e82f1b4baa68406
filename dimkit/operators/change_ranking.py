"""How well a model of earlier months ranks the lines that change plan or status in the latest one.

What bears on a change is uneven: use matters above the allowance, a contract in its last weeks, any debt
at all. Decision trees find such steps; a forest of them trains in a few passes over the data.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.validity import date_lit
from dimkit.operators.extracts import DATE, extract_positions

FEATURES = ["use", "unlimited", "calls", "overdue", "contract_days", "suspended"]
UNKNOWN = -1.0  # trees tell it from every real value

log = logging.getLogger(__name__)


def _single_rows(months: DataFrame, key: str, dates: list) -> DataFrame:
    """(key, pos, row) for keys with one distinct row on a date; ``pos`` counts the dates."""
    row = F.struct(*months.columns)
    per_date = months.where(F.col(key).isNotNull()).groupBy(key, DATE).agg(F.min(row).alias("row"), F.max(row).alias("other"))
    return per_date.where("row = other").join(extract_positions(months.sparkSession, dates), DATE).select(key, "pos", "row")


def _changed(now: str, later: str):
    return ~(F.col(f"{now}.plan_id").eqNullSafe(F.col(f"{later}.plan_id")) & F.col(f"{now}.status").eqNullSafe(F.col(f"{later}.status")))


def _features(rows: DataFrame, key: str) -> DataFrame:
    known = lambda c: F.coalesce(c.cast("double"), F.lit(UNKNOWN))
    return rows.select(
        key, "pos", "row",
        known(F.try_divide("row.data_used_mb", "row.data_allowance_mb")).alias("use"),
        F.col("row.data_allowance_mb").isNull().cast("double").alias("unlimited"),
        known(F.col("row.support_calls")).alias("calls"),
        known(F.col("row.overdue_amount")).alias("overdue"),
        F.coalesce(F.greatest(F.datediff("row.contract_end_date", f"row.{DATE}"), F.lit(-100)).cast("double"), F.lit(-101.0)).alias("contract_days"),
        (F.col("row.status") == "suspended").eqNullSafe(True).cast("double").alias("suspended"),
    )


def rank_changes(months: DataFrame, key: str, dates: list) -> DataFrame:
    """(key, extract_date, changed, score) for the keys of the last two ``dates``.

    The score is made from rows before the last date alone: the model learns from earlier pairs of
    neighbouring dates and sees a key as it was one date before. Its quality is logged: the share of
    couples of a changed and an unchanged key that it puts in the right order. No rows come of fewer than
    three dates, or if no earlier pair has both changed and unchanged keys.
    """
    empty = months.sparkSession.createDataFrame([], f"{key} {months.schema[key].dataType.simpleString()}, {DATE} date, changed boolean, score double")
    dates = sorted(dates)
    if len(dates) < 3:
        return empty
    last = len(dates) - 1
    # Sorted and stored, so that the same rows always grow the same trees.
    earlier = _features(_single_rows(months.where(F.col(DATE) < date_lit(dates[last])), key, dates), key)
    earlier = earlier.repartition(key).sortWithinPartitions(key, "pos").checkpoint()
    after = earlier.select(key, (F.col("pos") - 1).alias("pos"), F.col("row").alias("later"))
    pairs = earlier.join(after, [key, "pos"]).withColumn("label", _changed("row", "later").cast("double"))
    pairs = pairs.select(key, "pos", "label", *FEATURES).repartition(key).sortWithinPartitions(key, "pos").checkpoint()
    if pairs.select("label").distinct().count() < 2:
        return empty
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=5, subsamplingRate=0.7, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(pairs)
    scored = model.transform(earlier.where(F.col("pos") == last - 1)).select(key, "row", vector_to_array("probability")[1].alias("score"))
    latest = _single_rows(months.where(F.col(DATE) == date_lit(dates[last])), key, dates).select(key, F.col("row").alias("later"))
    result = scored.join(latest, key).select(key, date_lit(dates[last]).alias(DATE), _changed("row", "later").alias("changed"), "score").checkpoint()
    log.info("changes to %s: %.3f of couples in the right order", dates[last], ordered_share(result))
    return result


def ordered_share(scored: DataFrame) -> float:
    """The share of couples of a changed and an unchanged key in which the changed one scores higher,
    equal scores counting half (the area under the ROC curve)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    return evaluator.evaluate(scored.select("score", F.col("changed").cast("double").alias("label")))
