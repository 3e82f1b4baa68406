"""Approximate answers stay within their stated error bounds of the exact answers (DuckDB)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dimkit.plans import reports
from tests.conftest import duck_rows

SCALES = ["sf0.01", "sf0.1"]


@pytest.fixture(params=SCALES)
def root(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_distinct_keys_within_two_percent(spark, root):
    got = {r.extract_date.isoformat(): r.approx_keys for r in reports.approx_distinct_keys_per_extract(spark, root).collect()}
    _, exact = duck_rows("SELECT extract_date, count(DISTINCT subscriber_id) FROM subscriber_extracts GROUP BY 1", root)
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.02 * n


def test_duration_quantiles_within_rank_error(spark, root):
    got = {r.q: r.days for r in reports.approx_version_duration_quantiles(spark, root).collect()}
    _, rows = duck_rows(
        "SELECT effective_end_date - effective_start_date FROM subscriber_history "
        "WHERE active_flag = 0 AND subscriber_id IS NOT NULL ORDER BY 1",
        root,
    )
    values = [r[0] for r in rows]
    n = len(values)
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        lo = [i + 1 for i, v in enumerate(values) if v == got[q]]
        assert lo, (q, got[q])
        assert min(abs(rank - target) for rank in lo) <= 0.01 * n


def test_sampled_change_rate_within_tolerance(spark, root):
    got = {r.extract_date.isoformat(): r.change_rate for r in reports.sampled_change_rate(spark, root).collect()}
    sql = """
    WITH dates AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS pos
                   FROM (SELECT DISTINCT extract_date FROM subscriber_extracts)),
    single AS (SELECT s.subscriber_id, s.extract_date, d.pos, any_value(s) AS r
               FROM (SELECT DISTINCT * FROM subscriber_extracts WHERE subscriber_id IS NOT NULL) s JOIN dates d USING (extract_date)
               GROUP BY ALL HAVING count(*) = 1)
    SELECT c.extract_date, avg(CASE WHEN p.r.msisdn IS DISTINCT FROM c.r.msisdn OR p.r.account_id IS DISTINCT FROM c.r.account_id
        OR p.r.plan_id IS DISTINCT FROM c.r.plan_id OR p.r.status IS DISTINCT FROM c.r.status
        OR p.r.region_code IS DISTINCT FROM c.r.region_code OR p.r.credit_limit IS DISTINCT FROM c.r.credit_limit
        OR p.r.address IS DISTINCT FROM c.r.address OR p.r.services IS DISTINCT FROM c.r.services THEN 1.0 ELSE 0.0 END)
    FROM single c JOIN single p ON p.subscriber_id = c.subscriber_id AND p.pos = c.pos - 1 GROUP BY 1
    """
    _, exact = duck_rows(sql, root)
    assert set(got) == {d for d, _ in exact}
    for d, rate in exact:
        assert abs(got[d] - rate) <= max(0.01, 0.1 * rate)


def test_sampling_a_fraction_stays_close(spark, root):
    from dimkit.operators.extracts import change_share
    from dimkit.plans.tables import extract_dates, table
    from dimkit.spec import SUBSCRIBER

    ex = table(spark, root, "subscriber_extracts")
    dates = extract_dates(ex)
    full = {r.extract_date: r.change_rate for r in change_share(spark, ex, SUBSCRIBER, dates).collect()}
    half = {r.extract_date: r.change_rate for r in change_share(spark, ex, SUBSCRIBER, dates, 0.5).collect()}
    assert set(full) == set(half)
    # Half the keys: five standard errors of a share seen on that many.
    keys = min(r.n for r in ex.groupBy("extract_date").agg(F.count_distinct("subscriber_id").alias("n")).collect()) / 2
    for d in full:
        assert abs(full[d] - half[d]) <= 5 * math.sqrt(max(full[d] * (1 - full[d]), 1 / keys) / keys)
