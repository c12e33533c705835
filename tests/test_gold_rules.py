"""Gold builders and quality rules on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.operators import quality as Q
from emporium.operators.dedup import latest_by_key, newest_first
from emporium.plans import gold
from emporium.plans.rules import gold_rules, silver_rules
from emporium.plans.silver import live

T = dt.datetime


def test_is_deleted_null_zero_one(spark):
    df = spark.createDataFrame([("a", None), ("b", 0), ("c", 1)], "k string, is_deleted long")
    assert sorted(r[0] for r in live(df).collect()) == ["a", "b"]


def test_latest_by_key_nulls_last_and_ties(spark):
    rows = [
        ("k", None, T(2018, 1, 3), "null-version"),
        ("k", T(2018, 1, 1), T(2018, 1, 1), "old"),
        ("k", T(2018, 1, 2), T(2018, 1, 1), "new-early-extract"),
        ("k", T(2018, 1, 2), T(2018, 1, 2), "new"),
        ("j", None, T(2018, 1, 1), "only-null"),
    ]
    df = spark.createDataFrame(rows, "k string, u timestamp_ntz, e timestamp_ntz, v string")
    got = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], newest_first("u", "e")).collect()}
    assert got == {"k": "new", "j": "only-null"}


def test_payment_types_combined_sorted(spark):
    rows = [("o", 1, "VOUCHER", 1, 10.0, None), ("o", 2, "CREDIT_CARD", 3, 20.0, 0), ("o", 3, "VOUCHER", 1, 5.0, None),
            ("p", 1, None, None, None, None), ("q", 1, "BOLETO", 1, 9.0, 1)]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double, is_deleted long")
    got = {r["order_id"]: tuple(r)[1:] for r in gold.payments_per_order(df).collect()}
    assert got == {"o": ("CREDIT_CARD, VOUCHER", 5, 35.0, 3), "p": ("", None, None, 1)}


def test_daily_average_is_per_line(spark):
    rows = [(dt.date(2018, 1, 1), 2018, 1, "o", 10.0, 1.0, 3, "No"), (dt.date(2018, 1, 1), 2018, 1, "o", 30.0, 2.0, None, "Yes")]
    df = spark.createDataFrame(
        rows,
        "purchase_date date, purchase_year int, purchase_month int, order_id string, total_order_value double, "
        "freight_value double, delivery_days int, late_delivery_flag string",
    )
    r = gold.fact_sales_daily(df).first()
    assert (r["total_orders"], r["total_items_sold"], r["average_order_value"], r["total_sales"]) == (1, 2, 20.0, 40.0)
    assert (r["average_delivery_days"], r["late_deliveries"], r["total_freight"]) == (3.0, 1, 3.0)


def test_unique_counts_keys_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert Q.duplicated_keys(df, ["k"]).first()[0] == 2


def test_null_passes_value_rules_and_is_an_orphan(spark):
    df = spark.createDataFrame([(None, None), ("abc", 5)], "s string, n long")
    one = Q.count_violations(
        df,
        {
            "len": Q.length_violation("s", 3),
            "allowed": Q.allowed_violation("s", ["abc"]),
            "range": Q.range_violation("n", 0, 10),
            "gt": Q.greater_than_violation("n", 0),
        },
    ).first()
    assert tuple(one) == (0, 0, 0, 0)
    parent = spark.createDataFrame([("abc",)], "s string")
    assert Q.orphans(df, parent, "s").count() == 1


def test_nan_fails_an_upper_bound(spark):
    df = spark.createDataFrame([(float("nan"),), (91.0,), (-90.0,)], "x double")
    assert Q.count_violations(df, {"v": Q.range_violation("x", -90, 90)}).first()[0] == 2
    assert Q.count_violations(df, {"v": Q.range_violation("x", minimum=-90)}).first()[0] == 0


def test_rule_counts_and_severities():
    s = [r for rs in silver_rules().values() for r in rs]
    assert len(s) == 130
    sev = {k: sum(1 for r in s if r.severity == k) for k in ("CRITICAL", "ERROR", "WARNING")}
    assert sev == {"CRITICAL": 68, "ERROR": 50, "WARNING": 12}
    g = [r for rs in gold_rules().values() for r in rs]
    assert len(g) == 53
    assert len({r.name for r in s}) == 130 and len({r.name for r in g}) == 53


def test_gate_blocks_by_layer(spark):
    report = spark.createDataFrame(
        [("a", "FAIL", "ERROR"), ("b", "PASS", "CRITICAL"), ("c", "FAIL", "WARNING")],
        "validation_name string, status string, severity string",
    )
    Q.quality_gate(report, Q.SILVER_BLOCKING)
    with pytest.raises(Q.QualityGateError):
        Q.quality_gate(report, Q.GOLD_BLOCKING)


def test_table_rules_fail_on_planted_faults(spark):
    from emporium.plans.rules import run_silver_suite
    from emporium.plans.model import ShopModel

    class Planted(ShopModel):
        def current(self, name):
            df = super().current(name)
            if name == "customers":
                # One planted row: a duplicated id with a bad state and negative points.
                bad = df.limit(1).withColumns({"customer_state": F.lit("XX"), "loyalty_points": F.lit(-5).cast("long")})
                return df.unionByName(bad)
            return df

    import os

    model = Planted(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    res = {r["validation_name"]: r["status"] for r in run_silver_suite(spark, model.current).collect()}
    assert len(res) == 130
    assert res["customers.unique_customer_id"] == "FAIL"
    assert res["customers.customer_state.allowed_values"] == "FAIL"
    assert res["customers.loyalty_points.range_0.."] == "FAIL"


def test_daily_run_stops_after_writing_the_report(spark, small):
    # The landed customers hold NULL cities, a CRITICAL Silver rule: an enforced run must stop
    # after its report is on disk and before any table exists.
    from emporium.operators import storage
    from emporium.plans import daily
    from emporium.session import new_location

    location = new_location(spark, "daily")
    with pytest.raises(Q.QualityGateError):
        daily.run_pending(spark, small, location, daily.FIRST_RUN, last=daily.FIRST_RUN, enforce=True)
    reports = spark.read.option("header", True).csv(f"{location}/_reports/validate_silver")
    assert reports.count() == 130
    assert not storage.exists(spark, f"{location}/fact_sales") and not storage.exists(spark, f"{location}/customers")
    assert not storage.exists(spark, f"{location}/{daily.WATERMARK}")
