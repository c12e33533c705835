"""What is written from one set of rows agrees, also where computing them again would give others."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.functions.time import ntz_literal
from emporium.plans.publish import GOLD_TARGETS, publish_gold
from emporium.session import new_location
from helpers import spark_rows

NOW = dt.datetime(2018, 9, 1)


def random_keys(spark, name):
    """Keys that come out otherwise each time they are computed."""
    return spark.range(40).select(F.expr("uuid()").alias(name), F.col("id").alias("value"))


def test_a_gold_table_and_its_feed_hold_the_same_rows(spark):
    location = new_location(spark, "gold-once")
    path = publish_gold(spark, random_keys(spark, "customer_id"), GOLD_TARGETS["dim_customer"], location, "r1", ntz_literal(NOW))
    stored = spark.read.parquet(path).select("customer_id", "value")
    assert stored.count() == 40
    assert spark_rows(spark.read.parquet(f"{location}/_feed/dim_customer").select("customer_id", "value")) == spark_rows(stored)
