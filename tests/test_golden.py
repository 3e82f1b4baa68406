"""Golden cases of the Type 2 load on a small product catalog, and the edge cases around it."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.errors import ConfigError, LoadRejected, StoreError
from dimkit.operators import loads as L
from dimkit.operators import versions as V
from dimkit.plans.loads import load_type2
from dimkit.session import checkpoint_dir
from dimkit.sources import fs
from dimkit.sources.store import DimensionStore
from dimkit.spec import TableSpec

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
MAX = dt.date(9999, 12, 31)
SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)
SPEC = TableSpec(["product_id"], ["name", "price"])

EXTRACT_1 = [
    (1, "basic", 10, "a"), (2, "plus", 20, "b"), (3, "max", 30, "c"), (4, "data", 40, "d"),
    (5, "roam", None, "e"), (6, "family", 60, "f"), (7, "iot", 70, "g"),
]
EXTRACT_2 = [
    (1, "basic", 10, "a"), (2, "plus", 25, "b"), (4, "data", None, "d"), (5, "roam", 50, "e"),
    (6, "family2", None, "f"), (7, "iot", 70, "z"), (8, "fiber", 80, "h"),
]

EXPECTED = {
    (1, "basic", 10, "a", D1, MAX, 1),
    (2, "plus", 20, "b", D1, D2, 0),
    (2, "plus", 25, None, D2, MAX, 1),
    (3, "max", 30, "c", D1, MAX, 1),
    (4, "data", 40, "d", D1, MAX, 1),
    (5, "roam", None, "e", D1, MAX, 1),
    (6, "family", 60, "f", D1, D2, 0),
    (6, "family2", None, None, D2, MAX, 1),
    (7, "iot", 70, "g", D1, MAX, 1),
    (8, "fiber", 80, None, D2, MAX, 1),
}


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture()
def store(spark):
    return DimensionStore(spark, f"{checkpoint_dir(spark)}/golden-{uuid.uuid4().hex[:8]}")


def extract(spark, data, schema=SCHEMA):
    return spark.createDataFrame(data, schema)


def test_two_loads_give_golden_rows(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D2)
    got = store.read()
    assert got.columns == ["product_id", "name", "price", "note", "effective_start_date", "effective_end_date", "active_flag"]
    assert rows(got) == EXPECTED


def test_null_safe_also_versions_changes_to_and_from_null(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D2, null_safe=True)
    got = rows(store.read())
    assert len(got) == 12 and sum(r[-1] for r in got) == 8
    assert (4, "data", 40, "d", D1, D2, 0) in got and (4, "data", None, None, D2, MAX, 1) in got
    assert (5, "roam", None, "e", D1, D2, 0) in got and (5, "roam", 50, None, D2, MAX, 1) in got


def test_repeating_a_load_changes_nothing(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D2)
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D3)
    assert rows(store.read()) == EXPECTED


def test_steps_compose_to_the_load(spark):
    target = V.stamp_validity(extract(spark, EXTRACT_1), D1)
    source = extract(spark, EXTRACT_2)
    staged = V.expire_changed(target, source, SPEC, D2).unionByName(V.new_keys(target, source, SPEC, D2))
    stepwise = staged.unionByName(V.successor_versions(staged, source, SPEC, D2))
    assert rows(stepwise) == rows(L.scd2_apply(target, source, SPEC, D2)) == EXPECTED


def test_change_feed_lists_closed_and_opened_versions(spark):
    target = V.stamp_validity(extract(spark, EXTRACT_1), D1)
    feed = rows(L.scd2_changes(target, extract(spark, EXTRACT_2), SPEC, D2))
    assert feed == {
        ("close", 2, "plus", 20, "b", D1, D2, 0),
        ("insert", 2, "plus", 25, None, D2, MAX, 1),
        ("close", 6, "family", 60, "f", D1, D2, 0),
        ("insert", 6, "family2", None, None, D2, MAX, 1),
        ("insert", 8, "fiber", 80, None, D2, MAX, 1),
    }


def test_empty_first_extract_reads_back_with_schema(spark, store):
    load_type2(spark, store, extract(spark, []), SPEC, D1)
    got = store.read()
    assert got.count() == 0 and got.columns[-3:] == ["effective_start_date", "effective_end_date", "active_flag"]


def test_empty_later_extract_changes_nothing(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    before = rows(store.read())
    load_type2(spark, store, extract(spark, []), SPEC, D2)
    assert rows(store.read()) == before


def test_closed_only_key_is_reopened(spark):
    target = spark.createDataFrame(
        [(2, "plus", 20, "b", D1, D2, 0)],
        "product_id int, name string, price int, note string, effective_start_date date, effective_end_date date, active_flag int",
    )
    got = rows(L.scd2_apply(target, extract(spark, [(2, "plus", 20, "b")]), SPEC, D2))
    assert got == {(2, "plus", 20, "b", D1, D2, 0), (2, "plus", 20, None, D2, MAX, 1)}


def test_second_change_on_the_same_day_leaves_an_empty_interval(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    load_type2(spark, store, extract(spark, [(2, "plus", 25, "b")]), SPEC, D2)
    load_type2(spark, store, extract(spark, [(2, "plus", 26, "b")]), SPEC, D2)
    versions = sorted((r[4], r[5], r[6]) for r in store.read().where("product_id = 2").collect())
    assert versions == [(D1, D2, 0), (D2, D2, 0), (D2, MAX, 1)]


def test_source_validity_columns_are_replaced(spark):
    src = extract(spark, EXTRACT_1).withColumn("active_flag", F.lit(7))
    stamped = V.stamp_validity(src, D1)
    assert stamped.columns.count("active_flag") == 1
    assert {r.active_flag for r in stamped.collect()} == {1}


def test_schema_drift(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    wider = extract(spark, EXTRACT_2).withColumn("colour", F.lit("red"))
    load_type2(spark, store, wider, SPEC, D2)
    assert "colour" not in store.read().columns
    narrower = extract(spark, EXTRACT_2).drop("price")
    loads_before = store.committed_loads()
    with pytest.raises(ConfigError):
        load_type2(spark, store, narrower, SPEC, D3)
    assert store.committed_loads() == loads_before


@pytest.mark.parametrize(
    "data",
    [
        [(None, "x", 1, "n")] + EXTRACT_1[1:],
        EXTRACT_1 + [(2, "plus", 20, "b")],
        EXTRACT_1 + [(8, "fiber", 80, "h"), (8, "fiber", 80, "h")],
    ],
    ids=["null_key", "repeated_key", "repeated_new_key"],
)
def test_bad_keys_are_rejected_before_writing(spark, store, data):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    with pytest.raises(LoadRejected):
        load_type2(spark, store, extract(spark, data), SPEC, D2)
    assert store.committed_loads() == [1]


@pytest.mark.parametrize("keys,tracked", [([], ["name"]), (["product_id"], []), ("product_id", "name, ,price"), ("", "name")])
def test_empty_column_lists_are_rejected(keys, tracked):
    with pytest.raises(ConfigError):
        TableSpec(keys, tracked)


def test_column_lists_are_trimmed():
    spec = TableSpec("product_id", "name , price")
    assert spec.tracked == ("name", "price")


def test_incomplete_load_is_ignored_and_next_load_succeeds(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    before = rows(store.read())
    # A load stopped before its commit: files in the next load folder, no _SUCCESS.
    V.stamp_validity(extract(spark, EXTRACT_2), D2).drop("active_flag").write.parquet(f"{store.path}/load_id=2/active_flag=1")
    assert rows(store.read()) == before
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D2)
    assert store.committed_loads() == [1, 3]
    assert rows(store.read()) == EXPECTED


def test_back_dated_load_is_rejected(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D2)
    with pytest.raises(LoadRejected):
        load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D1)


def test_store_refuses_another_strategy(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    with pytest.raises(StoreError):
        store.write_plain(extract(spark, EXTRACT_2))


def test_unreadable_store_is_an_error(spark, store):
    fs.mkdirs(spark, f"{store.path}/load_id=1")
    fs.write_text(spark, f"{store.path}/load_id=1/_SUCCESS", "")
    with pytest.raises(StoreError):
        store.read()


def test_type1_upsert(spark):
    target = extract(spark, EXTRACT_1)
    got = rows(L.scd1_upsert(target, extract(spark, EXTRACT_2), SPEC))
    assert got == {
        (1, "basic", 10, "a"), (2, "plus", 25, "b"), (3, "max", 30, "c"), (4, "data", None, "d"),
        (5, "roam", 50, "e"), (6, "family2", None, "f"), (7, "iot", 70, "g"), (8, "fiber", 80, None),
    }


def test_bootstrap_refuses_an_existing_dimension(spark, sf01):
    from dimkit.plans.loads import dimension_bootstrap

    path = f"{checkpoint_dir(spark)}/bootstrap-{uuid.uuid4().hex[:8]}"
    first = dimension_bootstrap(spark, sf01, store_path=path)
    n = first.count()
    with pytest.raises(StoreError):
        dimension_bootstrap(spark, sf01, store_path=path)
    assert DimensionStore(spark, path).read().count() == n


def test_snapshot_keeps_the_table_and_shortens_reads(spark, store):
    load_type2(spark, store, extract(spark, EXTRACT_1), SPEC, D1)
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D2)
    n = store.write_snapshot()
    assert rows(store.read()) == EXPECTED
    load_type2(spark, store, extract(spark, EXTRACT_2), SPEC, D3)
    assert rows(store.read()) == EXPECTED and store.snapshots() == [n]


def test_nanosecond_timestamps_read_as_longs(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from dimkit.sources.bronze import nanos_scan

    folder = f"{checkpoint_dir(spark)}/nanos-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    fs.mkdirs(spark, folder)
    values = [1704067200123456789, -1, None]
    table = pa.table({"id": pa.array([1, 2, 3], pa.int64()), "ts": pa.array(values, pa.int64()).cast(pa.timestamp("ns"))})
    pq.write_table(table, f"{folder}/t.parquet")
    spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
    got = nanos_scan(spark, f"{folder}/t.parquet")
    assert dict(got.dtypes)["ts"] == "bigint"
    assert [r.ts for r in got.orderBy("id").collect()] == values


@pytest.mark.parametrize(
    "sf,after_first,after_second",
    [
        ("sf0.001", (439, 439), (787, 583)),
        ("sf0.01", (4502, 4502), (7894, 5853)),
        ("sf0.1", (44999, 44999), (79145, 58687)),
    ],
)
def test_composite_key_loads(spark, sf, after_first, after_second):
    """Order statistics per (customer, priority) as a dimension with a two-column key."""
    from tests.conftest import data_dir

    orders = spark.read.parquet(f"{data_dir(sf)}/orders.parquet")

    def snapshot(before):
        return (
            orders.where(F.col("o_orderdate") < F.lit(before).cast("date"))
            .groupBy("o_custkey", "o_orderpriority")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.max("o_orderdate").alias("last_order_date"))
        )

    spec = TableSpec(["o_custkey", "o_orderpriority"], ["n_orders", "last_order_date"])
    store = DimensionStore(spark, f"{checkpoint_dir(spark)}/orders-{uuid.uuid4().hex[:8]}")
    counts = []
    for d, before in ((D1, "1998-01-01"), (D2, "2000-01-01")):
        load_type2(spark, store, snapshot(before), spec, d)
        got = store.read()
        counts.append((got.count(), got.where("active_flag = 1").count()))
    assert counts == [after_first, after_second]


@pytest.mark.parametrize(
    "sf,expected",
    [
        ("sf0.001", [(180, 180), (240, 200), (280, 200), (280, 200), (340, 200)]),
        ("sf0.01", [(1800, 1800), (2400, 2000), (2800, 2000), (2800, 2000), (3400, 2000)]),
        ("sf0.1", [(18000, 18000), (24000, 20000), (28000, 20000), (28000, 20000), (34000, 20000)]),
    ],
)
def test_part_catalog_three_loads(spark, sf, expected):
    """Three product-catalog extracts derived from `part`: edits by key digit, then a revert."""
    from tests.conftest import data_dir

    part = spark.read.parquet(f"{data_dir(sf)}/part.parquet").select(
        "p_partkey", "p_name", "p_brand", "p_type", "p_size", "p_retailprice"
    )
    digit = F.col("p_partkey") % 10
    p1 = part.where(digit != 0).withColumn("p_brand", F.when(digit == 4, F.lit(None)).otherwise(F.col("p_brand")))
    p2 = (
        part.where(digit != 1)
        .withColumn("p_size", F.when(digit.isin(2, 5), F.col("p_size") + 1).otherwise(F.col("p_size")))
        .withColumn("p_brand", F.when(digit.isin(3, 5), F.lit(None)).otherwise(F.col("p_brand")))
        .withColumn("p_type", F.when(digit == 6, F.lit("RETYPED")).otherwise(F.col("p_type")))
    )
    spec = TableSpec(["p_partkey"], ["p_name", "p_brand", "p_size", "p_retailprice"])
    got = []
    for null_safe in (False, True):
        store = DimensionStore(spark, f"{checkpoint_dir(spark)}/part-{uuid.uuid4().hex[:8]}")
        for i, (d, ex) in enumerate(((D1, p1), (D2, p2), (D3, part))):
            load_type2(spark, store, ex, spec, d, null_safe)
            if null_safe and i == 0:
                continue
            t = store.read()
            got.append((t.count(), t.where("active_flag = 1").count()))
    assert got == expected
