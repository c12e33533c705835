"""The daily run against full builds over what had landed by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.operators.change_feed import apply_feed
from emporium.plans import daily
from emporium.plans.model import ShopModel
from emporium.plans.publish import GOLD_TARGETS
from emporium.functions.time import ntz_literal
from emporium.session import new_location
from emporium.sources.landed import read_table
from helpers import spark_rows

FIRST = dt.date(2018, 8, 31)
# The day on which the first shipment export after the first run lands, and the day of a stock export.
SHIPMENT_FILE_DAY, STOCK_FILE_DAY = dt.date(2018, 9, 20), dt.date(2018, 10, 22)


class LandedBy(ShopModel):
    """The shop model over the rows that had landed by the end of a day."""

    def __init__(self, spark, root, day):
        super().__init__(spark, root)
        self.rows = {n: r.where(F.col("run_day") <= F.lit(day)).drop("run_day", "_landed_at") for n, r in daily.landed_by_run(spark, root, FIRST).items()}
        self.day = day

    def landed(self, name):
        return self.rows[name]

    def as_of(self):
        return ntz_literal(dt.datetime.combine(self.day, dt.time(23, 59, 59)))


@pytest.fixture(scope="module", params=["small", "odd"])
def shop(request, spark):
    root = request.getfixturevalue(request.param)
    location = new_location(spark, "daily-once")
    log = daily.run_pending(spark, root, location, FIRST)
    return root, location, log


def replica(spark, location, name, day):
    feed = daily.read_feed(spark, location, name).where(F.col("run_day") <= F.lit(day)).withColumnRenamed("run_day", "run_ordinal")
    return apply_feed(None, feed, GOLD_TARGETS[name].keys, F.col("run_ordinal").desc())


@pytest.mark.parametrize("day", [FIRST, SHIPMENT_FILE_DAY, STOCK_FILE_DAY, None])
def test_every_gold_table_equals_a_full_build_after_the_run(spark, shop, day):
    root, location, log = shop
    day = day or log.agg(F.max("run_day")).first()[0]
    model = LandedBy(spark, root, day)
    totals = {r["table_name"]: r["total_rows"] for r in log.where(F.col("run_day") == F.lit(day)).collect()}
    assert totals
    for name in GOLD_TARGETS:
        want = getattr(model, name)()
        got = replica(spark, location, name, day).select(*want.columns)
        assert totals[name] == got.count(), name
        if name == "shipment_delivery_daily":
            got = got.where(F.col("snapshot_date") == F.lit(day))
        assert spark_rows(got) == spark_rows(want), name


def test_stored_tables_equal_their_feeds(spark, shop):
    _, location, log = shop
    for name in GOLD_TARGETS:
        want = replica(spark, location, name, dt.date(2100, 1, 1))
        assert spark_rows(read_table(spark, f"{location}/{name}").select(*want.columns)) == spark_rows(want), name


def test_two_passes_do_what_one_does_and_a_third_does_nothing(spark, shop):
    root, location, log = shop
    other = new_location(spark, "daily-twice")
    daily.run_pending(spark, root, other, FIRST, last=SHIPMENT_FILE_DAY)
    twice = daily.run_pending(spark, root, other, FIRST)
    want = spark_rows(log)
    assert spark_rows(twice) == want
    for name in GOLD_TARGETS:
        once = read_table(spark, f"{location}/{name}")
        assert spark_rows(read_table(spark, f"{other}/{name}").select(*once.columns)) == spark_rows(once), name
    assert spark_rows(daily.run_pending(spark, root, other, FIRST)) == want


def test_a_pass_that_broke_off_is_finished_before_newer_days(spark, small, monkeypatch):
    location = new_location(spark, "daily-broken")
    update = daily.DailyRuns._update_gold

    def broken(self, name):
        if name == "fact_sales":
            raise OSError("the store went away")
        update(self, name)

    monkeypatch.setattr(daily.DailyRuns, "_update_gold", broken)
    with pytest.raises(OSError):
        daily.run_pending(spark, small, location, FIRST, last=FIRST)
    monkeypatch.undo()
    log = daily.run_pending(spark, small, location, FIRST, last=dt.date(2018, 9, 20))
    runs = daily.DailyRuns(spark, small, location, FIRST, last=dt.date(2018, 9, 20))
    assert runs.days == [] and log.select("run_day").distinct().count() > 1
    for name in GOLD_TARGETS:
        want = replica(spark, location, name, dt.date(2100, 1, 1))
        assert spark_rows(read_table(spark, f"{location}/{name}").select(*want.columns)) == spark_rows(want), name
