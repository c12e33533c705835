"""The sales and review reports against SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import reports
from emporium.plans.expected_sql import expected_sql
from helpers import assert_same


@pytest.mark.parametrize("name", ["sales_cube", "sales_restatements", "complaint_words"])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_equals_expected_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(reports, name)(spark, folder), folder, expected_sql(name), name)


def test_a_version_of_an_earlier_state_that_lands_late_changes_no_report(spark):
    rows = [("a", 1, "2018-01-05", 10), ("a", 3, "2018-02-05", 30), ("a", 2, "2018-04-05", 20), ("a", None, "2018-05-05", 99)]
    landed = spark.createDataFrame(rows, "id string, version int, landed string, value int").withColumn("extracted_at", F.to_timestamp("landed"))
    states = reports.monthly_states(landed, ["id"], ["version", "extracted_at"], ["value"]).orderBy("begins").collect()
    assert [(s["begins"].month, s["ends"] and s["ends"].month, s["value"]) for s in states] == [(1, 2, 10), (2, 4, 30), (4, 5, 30), (5, None, 30)]
