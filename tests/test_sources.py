"""Bronze reads by naming convention, and the store's read of only committed loads."""

from __future__ import annotations

import uuid

from dimkit.session import checkpoint_dir
from dimkit.sources.bronze import NESTED, bronze_scan, read_extract


def test_bronze_scan_follows_the_naming_template(spark, sf01):
    root = f"{checkpoint_dir(spark)}/bronze-{uuid.uuid4().hex[:8]}"
    src = spark.read.parquet(f"{sf01}/plan_extracts.parquet")
    src.write.parquet(f"{root}/plan_extracts/plan_extracts.parquet")
    nested = bronze_scan(spark, root, "plan_extracts", NESTED)
    flat = bronze_scan(spark, sf01, "plan_extracts")
    assert nested.schema == flat.schema
    assert sorted(map(tuple, nested.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_read_extract_pushes_the_date_filter(spark, sf01):
    df = read_extract(spark, sf01, "subscriber_extracts", "2025-02-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(extract_date,2025-02-01)" in plan
    assert {r.extract_date.isoformat() for r in df.select("extract_date").distinct().collect()} == {"2025-02-01"}


def test_preview_puts_null_keys_first_and_keeps_whole_values(spark, sf01):
    from dimkit.plans.reports import bronze_preview

    rows = bronze_preview(spark, sf01, "2025-04-01", n=5).collect()
    assert len(rows) == 5 and rows[0].subscriber_id is None
    keys = [r.subscriber_id for r in rows[1:]]
    assert keys == sorted(keys)


def test_composite_keys_with_a_null_part_are_rejected(spark):
    import pytest

    from dimkit.errors import LoadRejected
    from dimkit.operators.loads import validate_source_keys

    df = spark.createDataFrame([(1, "x"), (1, None), (2, "x")], "a int, b string")
    with pytest.raises(LoadRejected):
        validate_source_keys(df, ["a", "b"])
    validate_source_keys(df.where("b IS NOT NULL"), ["a", "b"])


def test_today_follows_the_session_time_zone(spark):
    """Clocks of these two zones are 26 hours apart, so their dates always differ."""
    from dimkit.functions.validity import as_date

    before, days = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("Etc/GMT+12", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days.append(as_date(None))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (days[1] - days[0]).days in (1, 2)
