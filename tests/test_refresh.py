"""Full refreshes replace a table's schema; one broken table leaves the others loaded."""

from __future__ import annotations

import datetime as dt

import pytest

from dimkit.errors import BackDatedLoad
from dimkit.functions.text import fold_text
from dimkit.plans import configured, loads
from dimkit.session import work_root
from dimkit.sources.store import DimensionStore


def test_refresh_takes_over_each_extracts_schema(spark):
    store = DimensionStore(spark, work_root(spark, "refresh-test"))
    for rows, schema in (([(1, "a")], "id int, name string"), ([(1, "a", 2.5)], "id int, name string, fee double"), ([("x",)], "id string"), ([], "id string, day date")):
        extract = spark.createDataFrame(rows, schema)
        store.write_plain(extract)
        assert store.read().schema == extract.schema and [tuple(r) for r in store.read().collect()] == rows


def test_whole_file_extracts_load_again_and_again(spark):
    root = work_root(spark, "whole-file-test")
    control = spark.createDataFrame([("rates", "Y", "dim", "Y", "scd2", "id", "fee")], "table_name string, is_active string, dim_or_fact string, is_scd string, scd1_or_scd2 string, key_columns string, non_key_columns string")
    for day, fee in ((1, 5), (2, 5), (3, 7)):
        spark.createDataFrame([(1, fee), (2, 9)], "id int, fee int").write.mode("overwrite").parquet(f"{root}/bronze/rates/rates.parquet")
        store = configured.run_configured_load(spark, f"{root}/bronze", "rates", dt.date(2025, 1, day), f"{root}/silver", control=control, template="{table}/{table}.parquet")
    assert sorted((r.id, r.fee, r.effective_start_date.day, r.active_flag) for r in store.read().collect()) == [(1, 5, 1, 0), (1, 7, 3, 1), (2, 9, 1, 1)]


def test_back_dated_load_raises(spark, sf01):
    with pytest.raises(BackDatedLoad):
        loads.subscriber_scd2_load(spark, sf01, "2024-11-15")


def test_an_error_in_one_table_is_reported_whole(spark, sf01, monkeypatch):
    run = configured.run_configured_load

    def broken(spark, root, name, *args):
        if name == "plan_extracts":
            raise RuntimeError("x" * 2000)
        return run(spark, root, name, *args)

    monkeypatch.setattr(configured, "run_configured_load", broken)
    out = {r.table_name: r for r in configured.active_tables_load(spark, sf01).collect()}
    assert out["plan_extracts"].status == "failed" and len(out["plan_extracts"].reason) == 2000
    assert out["subscriber_extracts"].status == "loaded"


def test_names_fold_to_plain_letters(spark):
    df = spark.createDataFrame([("Søren Łuk\u00a0Đặng",), ("soren luk dang",), ("Weiß",)], "name string")
    assert [r[0] for r in df.select(fold_text(df.name)).collect()] == ["soren luk dang", "soren luk dang", "weiss"]
