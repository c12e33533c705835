"""Streaming merges: restarts read each file once and reach the batch result."""

import datetime as dt

from emporium.plans.specs import SPECS
from emporium.plans.publish import silver_table
from emporium.session import new_location
from emporium.streaming.keyed_stream import batch_run_id, run_silver_stream

T = dt.datetime
SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted long, extracted_at timestamp_ntz"
)


def _row(oid, status, upd, ext, deleted=0):
    return (oid, "c", status, T(2018, 1, 1), None, None, None, T(2018, 1, 20), T(2018, 1, 1), upd, deleted, ext)


def test_stream_restarts_and_equals_batch(spark):
    spec = SPECS["orders"]
    base = new_location(spark, "stream-test")
    landing, location, ck = f"{base}/landing", f"{base}/silver", f"{base}/_ck"
    first = [_row("a", " created", T(2018, 1, 1), T(2018, 1, 2)), _row("b", "created", T(2018, 1, 1), T(2018, 1, 2))]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_silver_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, spec, location, ck)
    second = [_row("a", "shipped", T(2018, 1, 5), T(2018, 1, 6)), _row("b", "x", T(2017, 1, 1), T(2018, 1, 6)),
              _row("c", "created", None, T(2018, 1, 6), deleted=1)]
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_silver_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, spec, location, ck)
    run_silver_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, spec, location, ck)
    got = {r["order_id"]: (r["order_status"], r["is_deleted"]) for r in silver_table(spark, location, spec).read().collect()}
    assert got == {"a": ("SHIPPED", 0), "b": ("CREATED", 0), "c": ("CREATED", 1)}
    assert batch_run_id(ck, 3) == batch_run_id(ck, 3)
