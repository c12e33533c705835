"""Replicas of Gold tables, and what comparing many runs asks of Spark's driver."""

import datetime as dt

from emporium.operators.quality import count_orphans
from emporium.operators.storage import exists
from emporium.plans import daily
from emporium.session import new_location
from helpers import spark_rows

SELLER = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"


def test_a_replicas_description_is_stored(spark):
    location, day = new_location(spark, "replica"), dt.date(2018, 9, 1)
    rows = [("s1", "01000", "osasco", "SP"), ("s2", None, "santos", "SP")]
    spark.createDataFrame(rows, SELLER).write.parquet(f"{location}/dim_seller")
    feed = [(*r, day, "INSERT") for r in rows] + [("s3", None, None, None, day, "DELETE")]
    spark.createDataFrame(feed, f"{SELLER}, run_day date, operation string").write.parquet(f"{location}/_feed/dim_seller")

    profile = daily.replay_table(spark, location, "dim_seller")

    assert "Exchange" not in profile._jdf.queryExecution().executedPlan().toString()
    assert exists(spark, f"{location}/_profiles/dim_seller/_SUCCESS")
    found = {r["column_name"]: (r["total_rows"], r["filled"], r["distinct_values"], r["total"]) for r in profile.collect()}
    assert found == {
        "seller_id": (2, 2, 2, None), "seller_zip_code_prefix": (2, 1, 1, None), "seller_city": (2, 2, 2, None), "seller_state": (2, 2, 1, None)
    }


def test_parents_of_many_states_are_not_broadcast(spark):
    child = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, None)], "state int, fk string")
    parent = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "state int, pk string")
    counted = count_orphans(child, parent, "fk", "pk", by=["state"])
    assert "BroadcastExchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(counted) == spark_rows(spark.createDataFrame([(1, 1), (2, 1)], "state int, violations long"))
