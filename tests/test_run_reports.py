"""Quality reports of many runs are evaluated table by table."""

import datetime as dt

from emporium.plans import daily
from emporium.plans.model import ShopModel
from emporium.plans.rules import run_silver_suite
from emporium.session import new_location
from helpers import spark_rows


def test_a_suite_can_run_table_by_table(spark, odd):
    model, kept = ShopModel(spark, odd), []

    def keep(results, name):
        kept.append(name)
        return results.sparkSession.createDataFrame(results.collect(), results.schema)

    assert spark_rows(run_silver_suite(spark, model.current, keep=keep)) == spark_rows(run_silver_suite(spark, model.current))
    assert len(kept) == 10


def test_reports_of_a_pass_are_evaluated_table_by_table(spark, small, monkeypatch):
    kept = []
    keep = daily.DailyRuns._kept
    monkeypatch.setattr(daily.DailyRuns, "_kept", lambda self, frame, name: kept.append(name) or keep(self, frame, name))
    daily.run_pending(spark, small, new_location(spark, "daily-reports"), dt.date(2018, 8, 31), last=dt.date(2018, 8, 31))
    assert {"results-orders", "results-fact_sales", "results-stock_reconciliation", "counts-fact_sales"} <= set(kept)
