"""Who is likely to change plan or status at the next extract: a logistic model on Spark ML.

Training examples are consecutive extract pairs of a key (one distinct row in both): features
describe the key at the earlier extract, the label says whether its plan or status differs at
the later one. Features are built with joins and per-key windows; the model is Spark ML's
distributed logistic regression. The last extract pair is held out to measure ranking quality
(area under the ROC curve) before the model, refitted on all pairs, scores the latest extract.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkit.operators.extracts import DATE, extract_positions, key_summary
from dimkit.spec import TableSpec

NUMERIC = ["credit_limit_k", "n_services", "opt_in", "tenure", "past_changes", "stored_versions", "account_lines_log"]
CATEGORICAL = ["status_n", "region_code_n"]


def _features(spark, extracts: DataFrame, history: DataFrame, spec: TableSpec, dates) -> DataFrame:
    """One row per (key, extract position) with the key's features there and, when the next
    extract also has exactly one row for it, ``label`` (plan or status changed)."""
    key = spec.keys[0]
    pos = extract_positions(spark, dates)
    single = key_summary(extracts, spec).where("single").join(pos, DATE).select(key, DATE, "pos", "row")
    nxt = single.select(key, (F.col("pos") - 1).alias("pos"), F.col("row").alias("next"))
    j = single.join(nxt, [key, "pos"], "left")
    changed = ~F.col("row.plan_id").eqNullSafe(F.col("next.plan_id")) | ~F.col("row.status").eqNullSafe(F.col("next.status"))
    j = j.withColumn("label", F.when(F.col("next").isNotNull(), changed.cast("double")))
    w = Window.partitionBy(key).orderBy("pos")
    j = j.withColumn("tenure", F.row_number().over(w).cast("double")).withColumn(
        "past_changes", F.coalesce(F.sum("label").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    )
    lines = extracts.where(F.col(key).isNotNull()).groupBy(DATE, "account_id").agg(F.countDistinct(key).alias("lines"))
    j = j.withColumn("account_id", F.col("row.account_id")).join(lines, [DATE, "account_id"], "left")
    versions = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("stored_versions"))
    j = j.join(versions, key, "left")
    return j.select(
        key,
        DATE,
        "pos",
        "label",
        (F.coalesce(F.col("row.credit_limit"), F.lit(0)).cast("double") / 1000.0).alias("credit_limit_k"),
        F.coalesce(F.size("row.services"), F.lit(0)).cast("double").alias("n_services"),
        F.coalesce(F.col("row.marketing_opt_in").cast("double"), F.lit(0.0)).alias("opt_in"),
        "tenure",
        "past_changes",
        F.coalesce(F.col("stored_versions"), F.lit(0.0)).alias("stored_versions"),
        F.log1p(F.coalesce(F.col("lines"), F.lit(1))).alias("account_lines_log"),
        F.coalesce(F.lower(F.trim(F.col("row.status"))), F.lit("unknown")).alias("status_n"),
        F.coalesce(F.upper(F.trim(F.col("row.region_code"))), F.lit("unknown")).alias("region_code_n"),
    )


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [c + "_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def change_propensity(spark, extracts: DataFrame, history: DataFrame, spec: TableSpec, dates) -> DataFrame:
    """Scores for the keys of the latest extract: probability that plan or status changes next.

    Columns: key, ``extract_date`` (the latest), ``change_probability`` and ``holdout_auc`` (area
    under the ROC curve on the last extract pair, for a model trained on the earlier pairs).
    """
    key = spec.keys[0]
    # Training makes several passes; a checkpoint stores the features once and cuts the lineage.
    feats = _features(spark, extracts, history, spec, dates).checkpoint()
    labelled = feats.where(F.col("label").isNotNull())
    last = len(dates) - 2  # position of the earlier extract of the last pair
    train, held = labelled.where(F.col("pos") < last), labelled.where(F.col("pos") == last)
    auc = None
    if train.limit(1).count() and held.limit(1).count():
        model = _pipeline().fit(train)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(held))
    model = _pipeline().fit(labelled)
    scored = model.transform(feats.where(F.col("pos") == len(dates) - 1))
    return scored.select(
        key,
        DATE,
        vector_to_array("probability")[1].alias("change_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
