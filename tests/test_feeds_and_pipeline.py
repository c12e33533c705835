"""Change feeds replay to the table they describe."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.operators.change_feed import apply_feed, diff
from helpers import spark_rows


def test_diff_and_apply_round_trip(spark):
    schema = "k string, v long"
    before = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema)
    after = spark.createDataFrame([("a", 1), ("b", 20), ("d", 4)], schema)
    feed = diff(before, after, ["k"])
    ops = {r["k"]: r["operation"] for r in feed.collect()}
    assert ops == {"b": "UPDATE", "c": "DELETE", "d": "INSERT"}
    feed = feed.withColumn("run_ordinal", F.lit(1))
    replica = apply_feed(before, feed, ["k"], F.col("run_ordinal").desc())
    assert spark_rows(replica) == spark_rows(after)


def test_group_diff_compares_rows_of_a_key_as_a_set(spark):
    from emporium.operators.change_feed import diff_groups

    schema = "k string, ship string"
    before = spark.createDataFrame([("a", "s1"), ("a", "s2"), ("b", "s1"), ("c", "s1")], schema)
    after = spark.createDataFrame([("a", "s2"), ("a", "s1"), ("b", "s1"), ("b", "s9"), ("d", "s1")], schema)
    got = sorted((r["k"], r["ship"], r["operation"]) for r in diff_groups(before, after, ["k"]).collect())
    assert got == [("b", "s1", "UPDATE"), ("b", "s9", "UPDATE"), ("c", None, "DELETE"), ("d", "s1", "INSERT")]


def test_a_replica_keeps_every_row_of_a_key(spark):
    feed = spark.createDataFrame(
        [("a", "s0", "INSERT", 1), ("a", "s1", "UPDATE", 2), ("a", "s2", "UPDATE", 2), ("b", "s1", "INSERT", 1), ("b", None, "DELETE", 2)],
        "k string, ship string, operation string, run_ordinal long",
    )
    replica = apply_feed(None, feed, ["k"], F.col("run_ordinal").desc())
    assert sorted((r["k"], r["ship"]) for r in replica.collect()) == [("a", "s1"), ("a", "s2")]
