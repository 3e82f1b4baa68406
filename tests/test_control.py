"""Resolving control rows read from a CSV control file."""

from __future__ import annotations

import uuid

from dimkit.operators.control import resolve_control
from dimkit.plans.configured import read_control
from dimkit.session import checkpoint_dir

CONTROL_CSV = """table_name,is_active,dim_or_fact,is_scd,scd1_or_scd2,key_columns,non_key_columns
part,N,dim,Y,scd1,p_partkey,p_name
part,Y,dim,Y,scd2,p_partkey,"p_name,p_brand,p_size,p_retailprice"
customer,Y,dim,Y,scd1,c_custkey,"c_name, c_nationkey, c_acctbal, c_mktsegment"
nation,Y,dim,N,scd1,n_nationkey,"n_name,n_regionkey"
region,Y,dim,N,none,r_regionkey,r_name
supplier,Y,dim,Y,scd2,s_suppkey,s_name
supplier,Y,dim,Y,scd1,s_suppkey,s_acctbal
orders,Y,fact,N,scd1,o_orderkey,o_orderstatus
cells,Y,dim,Y,scd2,cell_id,
"""


def test_control_rows_resolve(spark):
    path = f"{checkpoint_dir(spark)}/control-{uuid.uuid4().hex[:8]}.csv"
    with open(path.removeprefix("file:"), "w") as f:
        f.write(CONTROL_CSV)
    got = {r.table_name: (r.outcome, r.strategy, r.key_columns, r.tracked_columns) for r in resolve_control(read_control(spark, path)).collect()}
    assert got == {
        "part": ("load", "scd2", ["p_partkey"], ["p_name", "p_brand", "p_size", "p_retailprice"]),
        "customer": ("load", "scd1", ["c_custkey"], ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]),
        "nation": ("skip", "scd1", None, None),
        "region": ("bad_strategy", "none", None, None),
        "supplier": ("several", None, None, None),
        "orders": ("no_match", None, None, None),
        "cells": ("bad_columns", "scd2", None, None),
    }


def test_non_scd_table_is_skipped_or_refreshed(spark):
    """A control row with is_scd 'N' loads nothing unless a full refresh is asked for."""
    import datetime as dt

    from dimkit.plans.configured import configured_table_load

    root = f"{checkpoint_dir(spark)}/bronze-{uuid.uuid4().hex[:8]}"
    control = spark.createDataFrame(
        [("nation", "Y", "dim", "N", "scd1", "n_nationkey", "n_name")],
        "table_name string, is_active string, dim_or_fact string, is_scd string, scd1_or_scd2 string, "
        "key_columns string, non_key_columns string",
    )
    control.write.parquet(f"{root}/load_control.parquet")
    nation = spark.createDataFrame([(1, "A", dt.date(2025, 1, 1)), (1, "A", dt.date(2025, 1, 1))], "n_nationkey int, n_name string, extract_date date")
    nation.write.parquet(f"{root}/nation.parquet")
    assert configured_table_load(spark, root, "nation", "2025-01-01").count() == 0
    refreshed = configured_table_load(spark, root, "nation", "2025-01-01", non_scd="overwrite")
    assert refreshed.count() == 2


def test_active_tables_load_reports_each_table(spark, sf01):
    """Every counted control-table name gets one outcome, computed independently here."""
    import os

    import pyarrow.parquet as pq

    from dimkit.plans.configured import active_tables_load

    rows = pq.read_table(f"{sf01}/load_control.parquet").to_pylist()
    counted = [r for r in rows if r["is_active"] == "Y" and r["dim_or_fact"] == "dim"]
    expected = {}
    for name in {r["table_name"] for r in counted}:
        mine = [r for r in counted if r["table_name"] == name]
        strategy = mine[0]["scd1_or_scd2"] if len(mine) == 1 else None
        if len(mine) != 1 or strategy not in ("scd1", "scd2"):
            status = "failed"
        elif mine[0]["is_scd"] != "Y":
            status = "skipped"
        elif not os.path.exists(f"{sf01}/{name}.parquet"):
            status = "failed"
        else:
            status = "loaded"
        expected[name] = (status, strategy)
    got = {r.table_name: (r.status, r.strategy) for r in active_tables_load(spark, sf01).collect()}
    assert got == expected
    loaded = {r.table_name: r.rows_written for r in active_tables_load(spark, sf01).where("status = 'loaded'").collect()}
    assert all(n is not None and n > 0 for n in loaded.values())


def test_public_jobs_take_a_control_file_and_a_layout(spark, sf01):
    """One folder per table and a CSV control file give what the flat tables with their control table give."""
    from dimkit.plans.configured import active_tables_load, configured_table_load
    from dimkit.sources.bronze import NESTED

    root = f"{checkpoint_dir(spark)}/zone-{uuid.uuid4().hex[:8]}"
    spark.read.parquet(f"{sf01}/plan_extracts.parquet").where("extract_date = '2025-01-01'").write.parquet(f"{root}/plan_extracts/plan_extracts.parquet")
    control = f"{root}/control.csv"
    with open(control.removeprefix("file:"), "w") as f:
        f.write(CONTROL_CSV.splitlines()[0] + '\nplan_extracts,Y,dim,Y,scd2,plan_id,"plan_name,monthly_fee"\nnation,Y,dim,N,scd1,n_nationkey,n_name\n')
    loaded = configured_table_load(spark, root, "plan_extracts", "2025-01-01", control_path=control, template=NESTED)
    assert loaded.count() > 0 and loaded.where("active_flag = 1").count() == loaded.count()
    outcomes = active_tables_load(spark, root, "2025-01-01", control_path=control, template=NESTED).collect()
    assert [(r.table_name, r.status, r.rows_written) for r in outcomes] == [("nation", "skipped", None), ("plan_extracts", "loaded", loaded.count())]
