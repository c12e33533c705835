"""Physical plans: filters reach the scan, columns are pruned, no Python on the row path."""

from pyspark.sql import functions as F

from emporium.operators.dedup import latest_by_key, newest_first
from emporium.plans.model import ShopModel
from emporium.sources.landed import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, small):
    df = read_landed(spark, small, "shop_orders").where(F.col("extracted_at") > F.lit("2018-01-01").cast("timestamp_ntz"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scan = df.select("order_id")._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(extracted_at), GreaterThan(extracted_at" in plan
    assert "ReadSchema: struct<order_id:string,extracted_at:timestamp_ntz>" in scan


def test_top1_is_limited_before_the_shuffle(spark, small):
    c = read_landed(spark, small, "shop_customers")
    df = latest_by_key(c, ["customer_id"], newest_first("updated_at", "extracted_at"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_gold_plans_have_no_python_udf(spark, small):
    m = ShopModel(spark, small)
    for df in (m.fact_sales(), m.fact_payments(), m.fact_sales_daily(), m.fact_shipment_delivery()):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_bucket_reads_prune_directories(spark, small):
    from emporium.plans.publish import load_silver, silver_table
    from emporium.plans.specs import SPECS
    from emporium.session import new_location, new_run_id

    spec = SPECS["order_items"]
    location = new_location(spark, "prune")
    load_silver(spark, read_landed(spark, small, spec.source), spec, location, new_run_id())
    plan = silver_table(spark, location, spec).read_buckets([3, 5])._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [_bucket" in plan and "IN (3,5)" in plan
