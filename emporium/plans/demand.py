"""How many pieces each product category will sell in the coming weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.model import ShopModel
from emporium.plans.silver import live
from emporium.session import new_location

#: The Monday from which on sales are forecast; only earlier purchases are learnt from.
START = _dt.date(2018, 6, 4)
WEEKS = 12
#: Weeks whose mean is the plain forecast, and the spans that are tried beside it.
PLAIN = 13
SPANS = (4, 8, PLAIN, 26)


def weekly_pieces(m: ShopModel) -> DataFrame:
    """Pieces sold per category (NULL is one) and week; weeks without sales have no row."""
    products = m.current("products").select("product_id", "product_category_name")
    orders = live(m.current("orders")).where("order_purchase_timestamp is not null")
    orders = orders.select("order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
    lines = live(m.current("order_items")).select("order_id", "product_id").join(orders, "order_id").join(products, "product_id", "left")
    return lines.groupBy("product_category_name", "week_start").agg(F.count(F.lit(1)).alias("pieces"))


def _misses(sold: Column, first: int, expected: Column) -> Column:
    """Summed differences between an expected number and what was sold in WEEKS weeks, from a map of week numbers."""
    weeks = F.sequence(F.lit(first), F.lit(first + WEEKS - 1))
    return F.aggregate(weeks, F.lit(0.0), lambda total, week: total + F.abs(F.coalesce(F.try_element_at(sold, week), F.lit(0)) - expected))


def expected_weekly(weekly: DataFrame, start: _dt.date = START) -> DataFrame:
    """Per category sold before ``start``: the pieces ``expected`` a week, the ``plain`` mean, and how far both ``missed``.

    The span of weeks whose mean would have forecast the last WEEKS weeks best, over all
    categories, is averaged with the plain span, so one unusual quarter can't mislead it
    far. The misses cover the weeks from ``start`` on, as far as they are known.
    """
    number = (F.datediff("week_start", F.lit(start)) / 7).cast("int")  # 0 is the first week to forecast
    rows = weekly.select("product_category_name", "pieces", number.alias("week"))
    mean = lambda weeks, before: F.coalesce(F.sum(F.when(F.col("week").between(before - weeks, before - 1), F.col("pieces"))), F.lit(0)) / weeks
    near = F.when(F.col("week").between(-WEEKS, WEEKS - 1), F.struct("week", "pieces"))
    categories = rows.groupBy("product_category_name").agg(
        *[mean(span, before).alias(f"mean_{span}_{-before}") for span in SPANS for before in (0, -WEEKS)],
        F.map_from_entries(F.collect_list(near)).alias("sold"), F.min("week").alias("since"),
    ).where("since < 0")
    tried = categories.agg(*[F.sum(_misses(F.col("sold"), -WEEKS, F.col(f"mean_{span}_{WEEKS}"))) for span in SPANS]).first()
    best = min(zip(tried, SPANS), key=lambda t: t[0] or 0.0)[1]
    plain = F.col(f"mean_{PLAIN}_0")
    expected = (plain + F.col(f"mean_{best}_0")) / 2
    return categories.select(
        "product_category_name", expected.alias("expected"), plain.alias("plain"),
        _misses(F.col("sold"), 0, expected).alias("missed"), _misses(F.col("sold"), 0, plain).alias("plain_missed"),
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected pieces per category for each of the twelve weeks from June 4th, 2018.

    The error reached is written beside the forecast, with that of the plain one.
    """
    location = new_location(spark, "demand")
    expected_weekly(weekly_pieces(ShopModel(spark, root))).write.parquet(f"{location}/categories")
    categories = spark.read.parquet(f"{location}/categories")
    categories.agg(F.sum("missed").alias("missed"), F.sum("plain_missed").alias("plain_missed")).write.json(f"{location}/quality")
    weeks = F.array(*[F.lit(START + _dt.timedelta(weeks=w)) for w in range(WEEKS)])
    return categories.select("product_category_name", F.explode(weeks).alias("week_start"), F.col("expected").alias("expected_pieces"))
