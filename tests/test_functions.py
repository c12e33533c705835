"""Column functions and derived measures on hand-written rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.functions import measures as M
from emporium.functions.buckets import bucket_of
from emporium.functions.text import clean_strings
from emporium.functions.time import parse_date_or_datetime, parse_datetime, parse_event_time


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a  ",), ("\tb ",), (" c",), ("",), (None,)], "s string")
    got = [r[0] for r in clean_strings(df).collect()]
    assert got == ["a", "\tb", " c", "", None]


def test_title_case_splits_on_spaces_only(spark):
    df = spark.createDataFrame([("d'oeste mogi-guacu",), ("SÃO paulo",), ("\tbarra do sul",), (None,)], "c string")
    got = [r[0] for r in clean_strings(df, title=["c"]).collect()]
    assert got == ["D'oeste Mogi-guacu", "São Paulo", "\tbarra Do Sul", None]


def test_upper_after_trim_and_defaults(spark):
    df = spark.createDataFrame([(" delivered ", None), ("Shipped", 5)], "s string, p long")
    got = [tuple(r) for r in clean_strings(df, upper=["s"], defaults={"p": 0}).collect()]
    assert got == [("DELIVERED", 0), ("SHIPPED", 5)]


def test_time_parsing(spark):
    rows = [
        ("2018-02-03 10:11:12",),
        (" 2018-02-03 10:11:12 ",),
        ("2018-02-03T10:11:12Z",),
        ("31/02/2018 10:00",),
        ("2018-02-31 10:00:00",),
        ("2018-02-03",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(
        parse_datetime(F.col("t")).alias("a"),
        parse_event_time(F.col("t")).alias("b"),
        parse_date_or_datetime(F.col("t")).alias("c"),
    ).collect()
    ts = dt.datetime(2018, 2, 3, 10, 11, 12)
    assert [r["a"] for r in out] == [ts, ts, None, None, None, None, None]
    assert [r["b"] for r in out] == [ts, ts, ts, None, None, None, None]
    assert [r["c"] for r in out] == [ts, ts, None, None, None, dt.datetime(2018, 2, 3), None]


def test_late_delivery_flag_cases(spark):
    # Delivered at 23:59 on the estimated day; the next day; never; with no estimate.
    est = dt.datetime(2018, 5, 10)
    rows = [
        (dt.datetime(2018, 5, 10, 23, 59), est),
        (dt.datetime(2018, 5, 11, 0, 1), est),
        (None, est),
        (dt.datetime(2018, 5, 11), None),
    ]
    df = spark.createDataFrame(rows, "d timestamp_ntz, e timestamp_ntz")
    delay = M.day_diff(F.col("d"), F.col("e"))
    got = [r[0] for r in df.select(M.late_delivery_flag(F.col("d"), delay)).collect()]
    assert got == ["No", "Yes", "Pending", "No"]


def test_review_category(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (3,), (4,), (5,)], "s long")
    got = [r[0] for r in df.select(M.review_category(F.col("s"))).collect()]
    assert got == ["No Review", "Poor", "Poor", "Average", "Good", "Good"]


def test_shipment_flags(spark):
    as_of = F.lit("2018-06-01 00:00:00").cast("timestamp_ntz")
    rows = [
        (" delivered", dt.datetime(2018, 5, 1)),
        ("In_Transit", dt.datetime(2018, 5, 1)),
        ("out_for_delivery", dt.datetime(2018, 7, 1)),
        (None, dt.datetime(2018, 5, 1)),
        ("exception", None),
    ]
    df = spark.createDataFrame(rows, "s string, e timestamp_ntz")
    got = [
        tuple(r)
        for r in df.select(
            M.is_delivered(F.col("s")), M.is_in_transit(F.col("s")), M.is_delayed(F.col("s"), F.col("e"), as_of)
        ).collect()
    ]
    assert got == [(1, 0, 0), (0, 1, 1), (0, 1, 0), (0, 0, 0), (0, 0, 0)]


def test_buckets_are_stable_and_in_range(spark):
    df = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("k"))
    b = df.select(bucket_of("k").alias("b"))
    stats = b.groupBy("b").count().collect()
    assert all(0 <= r["b"] < 32 for r in stats)
    assert max(r["count"] for r in stats) < 2 * 2000 / 32
    # A string key and the same value typed as a number land in the same bucket.
    nums = spark.createDataFrame([(7, "7")], "n long, s string")
    r = nums.select(bucket_of("n").alias("a"), bucket_of("s").alias("b")).first()
    assert r["a"] == r["b"]
