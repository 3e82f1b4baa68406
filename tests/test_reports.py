"""Laws of the history rewrites and checks of the learning jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from dimkit.operators import quality as Q
from dimkit.plans import insights
from dimkit.plans.tables import table
from dimkit.spec import SUBSCRIBER


def bag(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_duplicate_matching_folds_case_accents_and_script(spark):
    # Made-up people for the test: 1 and 2 are one person written two ways; 3 shares 1's
    # mailbox under another domain; 4 is someone else.
    rows = [
        (1, "José Marín", "jose.marin7@example.org", ("1 High Street", "Town", "Q100")),
        (2, "  JOSE   marin ", None, ("1 high  street", "Town", "q100")),
        (3, "Jose Marin", "jose.marin7@example.net", None),
        (4, "Мария Иванова", "maria@example.org", ("2 Low Street", "Town", "Q200")),
        (5, "Mariya Ivanova", "maria@example.org", None),
    ]
    df = spark.createDataFrame(rows, "subscriber_id bigint, full_name string, email string, address struct<street:string,city:string,postcode:string>")
    got = {(r.subscriber_id, r.evidence, r.group_key) for r in Q.duplicate_groups(df).collect()}
    assert got == {
        (1, "name_address", 1), (2, "name_address", 1),
        (1, "name_mailbox", 1), (3, "name_mailbox", 1),
        (4, "email", 4), (5, "email", 4),
        (4, "name_mailbox", 4), (5, "name_mailbox", 4),
    }


def test_anomaly_detection_flags_a_late_extract(spark, sf01):
    flagged = insights.extract_anomaly_detection(spark, sf01).where("is_anomaly")
    late = {(r.table_name, str(r.extract_date)) for r in flagged.where("metric = 'landing_delay_hours'").collect()}
    assert ("subscriber_extracts", "2025-05-01") in late


def test_propensity_scores_the_latest_extract(spark, sf01):
    scored = insights.change_propensity_model(spark, sf01)
    r = scored.agg(F.min("change_probability"), F.max("change_probability"), F.first("holdout_auc")).collect()[0]
    assert 0.0 <= r[0] <= r[1] <= 1.0 and 0.0 <= r[2] <= 1.0
    latest = table(spark, sf01, "subscriber_extracts").agg(F.max("extract_date")).collect()[0][0]
    assert {x.extract_date for x in scored.select("extract_date").distinct().collect()} == {latest}


def test_propensity_model_learns_a_planted_signal(spark):
    import datetime as dt
    import random

    from dimkit.operators.propensity import change_propensity

    # Made-up subscribers: lines with three add-on services change plan at the next extract
    # three times in five; other lines once in thirty.
    rnd = random.Random(11)
    dates = [dt.date(2025, m, 1) for m in range(1, 9)]
    churny = {k: rnd.random() < 0.3 for k in range(600)}
    plans = {k: 100 + rnd.randint(0, 3) for k in churny}
    rows = []
    for d in dates:
        for k in churny:
            services = ["a", "b", "c"] if churny[k] else ["a"]
            rows.append((k, 7 + k % 5, plans[k], "active", "RG01", d, services))
            if rnd.random() < (0.6 if churny[k] else 1 / 30):
                plans[k] += 1
    schema = "subscriber_id bigint, account_id bigint, plan_id bigint, status string, region_code string, extract_date date, services array<string>"
    extracts = spark.createDataFrame(rows, schema).selectExpr(
        "*", "CAST(1000 AS DECIMAL(12,2)) AS credit_limit", "true AS marketing_opt_in",
        "'+990' AS msisdn", "CAST(NULL AS STRUCT<street:STRING,city:STRING,postcode:STRING>) AS address",
    )
    history = spark.createDataFrame([], "subscriber_id bigint, active_flag int")
    scored = change_propensity(spark, extracts, history, SUBSCRIBER, dates)
    assert scored.first()["holdout_auc"] > 0.8


def test_anomaly_detection_flags_a_volume_spike(spark):
    import datetime as dt

    # Made-up extracts: eight steady months, then one with three times the rows.
    rows = []
    for m in range(1, 10):
        n = 300 if m == 9 else 100
        for k in range(n):
            rows.append((k, f"v{k % 7}", dt.date(2025, m, 1), dt.datetime(2025, m, 1, 2)))
    df = spark.createDataFrame(rows, "k bigint, v string, extract_date date, ingested_at timestamp_ntz")
    scored = Q.flag_anomalies(Q.extract_metrics(df, ["k"], ["v"]), "made_up")
    flagged = {(str(r.extract_date), r.metric) for r in scored.where("is_anomaly").collect()}
    assert ("2025-09-01", "rows") in flagged and ("2025-09-01", "keys") in flagged
    assert all(d == "2025-09-01" for d, _ in flagged)
