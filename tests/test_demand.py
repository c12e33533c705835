"""The demand forecast against later sales and hand-made weeks."""

import datetime as dt

from emporium.plans import demand
from emporium.plans.model import ShopModel
from helpers import data_dir


def test_no_worse_than_the_plain_forecast(spark):
    root = data_dir("sf0.1")
    rows = demand.demand_forecast(spark, root).collect()
    sold = {(r[0], r[1]): r[2] for r in demand.weekly_pieces(ShopModel(spark, root)).collect()}
    weeks = [demand.START + dt.timedelta(weeks=w) for w in range(-demand.PLAIN, demand.WEEKS)]
    categories = {c for c, week in sold if week and week < demand.START}
    assert {(r[0], r[1]) for r in rows} == {(c, w) for c in categories for w in weeks[demand.PLAIN :]} and len(rows) == 12 * len(categories)
    plain = {c: sum(sold.get((c, w), 0) for w in weeks[: demand.PLAIN]) / demand.PLAIN for c in categories}
    missed = sum(abs(r["expected_pieces"] - sold.get((r[0], r[1]), 0)) for r in rows)
    assert missed <= 1.05 * sum(abs(plain[r[0]] - sold.get((r[0], r[1]), 0)) for r in rows)


def test_steady_old_and_new_categories(spark):
    week = lambda n: demand.START + dt.timedelta(weeks=n)
    rows = [("steady", week(n), 5) for n in range(-30, 12)] + [(None, week(-60), 3), ("new", week(2), 9)]
    got = {r[0]: r for r in demand.expected_weekly(spark.createDataFrame(rows, "product_category_name string, week_start date, pieces long")).collect()}
    assert set(got) == {"steady", None} and got["steady"]["expected"] == 5 and got["steady"]["missed"] == 0 and got[None]["expected"] == 0


def test_nothing_sold(spark):
    empty = spark.createDataFrame([], "product_category_name string, week_start date, pieces long")
    assert demand.expected_weekly(empty).collect() == []
