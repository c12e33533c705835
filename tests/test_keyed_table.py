"""Keyed merges: batch by batch equals a full rebuild, and writes stay local to buckets."""

import datetime as dt
import os

from pyspark.sql import functions as F
from emporium.operators.keyed_table import KeyedTable
from emporium.plans.publish import load_silver, silver_table, utc_now
from emporium.plans.silver import current_state
from emporium.plans.specs import SPECS
from emporium.session import new_location, new_run_id
from emporium.sources.landed import read_landed
from helpers import spark_rows

T = dt.datetime
SCHEMA = "order_id string, order_status string, updated_at timestamp_ntz, is_deleted long, extracted_at timestamp_ntz"


def _files(path):
    out = {}
    for d, _, names in os.walk(path.replace("file:", "")):
        if "_staging" in d:
            continue
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(d, n)] = os.path.getmtime(os.path.join(d, n))
    return out


def _table(spark):
    return KeyedTable(spark, new_location(spark, "kt") + "/orders", ["order_id"], ["updated_at"], ["extracted_at"])


def test_late_older_version_never_wins_and_ties_go_to_later_batch(spark):
    t = _table(spark)
    b1 = spark.createDataFrame([("a", "SHIPPED", T(2018, 1, 5), 0, T(2018, 1, 6)), ("b", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 6))], SCHEMA)
    b2 = spark.createDataFrame([("a", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 7)), ("b", "APPROVED", T(2018, 1, 1), 0, T(2018, 1, 7))], SCHEMA)
    t.merge(b1, run_id="r1", processed_at=utc_now())
    t.merge(b2, run_id="r2", processed_at=utc_now())
    got = {r["order_id"]: r["order_status"] for r in t.read().collect()}
    assert got == {"a": "SHIPPED", "b": "APPROVED"}


def test_empty_batch_writes_nothing(spark):
    t = _table(spark)
    assert t.merge(spark.createDataFrame([], SCHEMA), run_id="r0", processed_at=utc_now()) is None
    assert not t.exists()


def test_untouched_buckets_keep_their_files_and_rerun_changes_nothing(spark):
    t = _table(spark)
    rows = [(f"k{i:03d}", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 2)) for i in range(200)]
    t.merge(spark.createDataFrame(rows, SCHEMA), run_id="r1", processed_at=utc_now())
    before = _files(t.path)
    one = spark.createDataFrame([("k007", "SHIPPED", T(2018, 2, 1), 0, T(2018, 2, 2))], SCHEMA)
    res = t.merge(one, run_id="r2", processed_at=utc_now())
    after = _files(t.path)
    assert len(res.touched_buckets) == 1
    changed = {p for p in after if p not in before or after[p] != before[p]}
    assert changed and all(f"_bucket={res.touched_buckets[0]}" in p for p in changed)
    snapshot = spark_rows(t.read().drop("_silver_run_id", "_silver_processed_at"))
    t.merge(one, run_id="r3", processed_at=utc_now())
    assert spark_rows(t.read().drop("_silver_run_id", "_silver_processed_at")) == snapshot


def test_new_column_is_admitted_and_old_rows_read_null(spark):
    t = _table(spark)
    t.merge(spark.createDataFrame([("a", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 2))], SCHEMA), run_id="r1", processed_at=utc_now())
    wider = spark.createDataFrame(
        [("b", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 3), "web")], SCHEMA + ", channel string"
    )
    t.merge(wider, run_id="r2", processed_at=utc_now())
    got = {r["order_id"]: r["channel"] for r in t.read().collect()}
    assert got == {"a": None, "b": "web"}


def test_delete_removes_the_emptied_bucket(spark):
    t = _table(spark)
    t.merge(spark.createDataFrame([("solo", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 2))], SCHEMA), run_id="r1", processed_at=utc_now())
    bucket = t._buckets_of(spark.createDataFrame([("solo",)], "order_id string"))[0]
    keys = spark.createDataFrame([("solo",)], "order_id string")
    res = t.merge(spark.createDataFrame([], SCHEMA), run_id="r2", processed_at=utc_now(), deleted_keys=keys)
    assert res.emptied_buckets == [bucket]
    assert not os.path.exists(f"{t.path}/_bucket={bucket}".replace("file:", ""))


def test_retry_of_a_run_reuses_its_staged_work(spark):
    t = _table(spark)
    b = spark.createDataFrame([("a", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 2))], SCHEMA)
    manifest = new_location(spark, "m")
    t.merge(b, run_id="same", processed_at=utc_now(), manifest_path=manifest, table_name="orders")
    t.merge(b, run_id="same", processed_at=utc_now(), manifest_path=manifest, table_name="orders")
    m = spark.read.parquet(manifest)
    assert [tuple(r) for r in m.select("order_id", "operation").collect()] == [("a", "INSERT")]


def test_incremental_equals_full_on_landed_batches(spark, odd):
    # Tiny batches: the newest three landing days one at a time after a bulk first run.
    spec = SPECS["orders"]
    landed = read_landed(spark, odd, spec.source)
    days = [r[0] for r in landed.select(F.to_date("extracted_at").alias("d")).distinct().orderBy(F.desc("d")).limit(3).collect()]
    location = new_location(spark, "inc")
    cut = min(days)
    load_silver(spark, landed.where(F.to_date("extracted_at") < cut), spec, location, new_run_id())
    for d in sorted(days):
        load_silver(spark, landed.where(F.to_date("extracted_at") == d), spec, location, new_run_id())
    got = silver_table(spark, location, spec).read().select(*spec.columns)
    assert spark_rows(got) == spark_rows(current_state(landed, spec))


def test_bucketing_is_a_stored_table_property(spark):
    path = new_location(spark, "props") + "/orders"
    t = KeyedTable(spark, path, ["order_id"], ["updated_at"], ["extracted_at"], buckets=8)
    t.merge(spark.createDataFrame([("a", "CREATED", T(2018, 1, 1), 0, T(2018, 1, 2))], SCHEMA), run_id="r1", processed_at=utc_now())
    reopened = KeyedTable(spark, path, ["order_id"], ["updated_at"], ["extracted_at"])
    assert reopened.buckets == 8
    keys = spark.createDataFrame([("a",)], "order_id string")
    assert [r["order_id"] for r in reopened.lookup(keys).collect()] == ["a"]


def test_an_old_batch_delivered_again_does_not_revert_rows(spark):
    # Order lines carry no update time, so only their landing time ranks them.
    spec, location = SPECS["order_items"], new_location(spark, "again")
    schema = "order_id string, order_item_id long, price double, extracted_at timestamp_ntz"
    first = spark.createDataFrame([("a", 1, 10.0, T(2018, 1, 1))], schema)
    second = spark.createDataFrame([("a", 1, 20.0, T(2018, 1, 2))], schema)
    for batch in (first, second, first):
        load_silver(spark, batch, spec, location, new_run_id())
    assert [r["price"] for r in silver_table(spark, location, spec).read().collect()] == [20.0]


def test_load_admits_new_columns_and_reads_null_for_absent_ones(spark):
    spec, location = SPECS["order_items"], new_location(spark, "evolving")
    old = spark.createDataFrame(
        [("a", 1, 2.5, T(2018, 1, 1))], "order_id string, order_item_id long, freight_value double, extracted_at timestamp_ntz"
    )
    new = spark.createDataFrame(
        [("b", 1, "ribbon", T(2018, 1, 2))], "order_id string, order_item_id long, wrapping string, extracted_at timestamp_ntz"
    )
    load_silver(spark, old, spec, location, new_run_id())
    load_silver(spark, new, spec, location, new_run_id())
    rows = silver_table(spark, location, spec).read()
    assert set(spec.columns) <= set(rows.columns)
    assert {(r["order_id"], r["freight_value"], r["wrapping"]) for r in rows.collect()} == {("a", 2.5, None), ("b", None, "ribbon")}


def test_a_first_load_and_its_manifest_hold_the_same_keys(spark):
    location = new_location(spark, "keyed-once")
    table = KeyedTable(spark, f"{location}/t", ["k"])
    # Keys that come out otherwise each time they are computed.
    batch = spark.range(40).select(F.expr("uuid()").alias("k"), F.col("id").alias("value"))
    table.merge(batch, "r1", utc_now(), manifest_path=f"{location}/_manifest", table_name="t")
    assert table.read().count() == 40
    assert spark_rows(spark.read.parquet(f"{location}/_manifest").select("k")) == spark_rows(table.read().select("k"))
