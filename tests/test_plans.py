"""Physical plans: the Type 2 load shuffles once, reads no closed history, stays in the JVM."""

from __future__ import annotations

import datetime as dt
import re

from dimkit.operators import loads as L
from dimkit.plans.loads import seeded_store
from dimkit.plans.tables import extract, table
from dimkit.spec import SUBSCRIBER

D = dt.date(2025, 1, 1)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type2_load_plan(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        store = seeded_store(spark, table(spark, sf01, "subscriber_history"), "plan-check")
        out = L.scd2_load(store.read_open(), extract(spark, sf01, "subscriber_extracts", D), SUBSCRIBER, D)
        text = plan_text(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning\(subscriber_id", text)) == 1
    assert "SortMergeJoin" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text
    assert "active_flag=0" not in text
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date,2025-01-01)]" in text


def test_extract_scan_reads_only_needed_columns(spark, sf01):
    df = extract(spark, sf01, "subscriber_extracts", D).select("subscriber_id", "plan_id")
    text = plan_text(df)
    assert "ReadSchema: struct<subscriber_id:bigint,plan_id:bigint" in text


def test_preview_is_a_top_k(spark, sf01):
    from dimkit.plans.reports import bronze_preview

    assert "TakeOrderedAndProject" in plan_text(bronze_preview(spark, sf01))


def test_reports_stay_in_the_jvm(spark, sf01):
    from dimkit.plans import reports

    for job in (reports.history_integrity_audit, reports.extract_diff, reports.source_key_validation,
                reports.account_plan_mix_current, reports.formatting_only_changes):
        assert "EvalPython" not in plan_text(job(spark, sf01)), job.__name__
