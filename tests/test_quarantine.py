"""Rows held out of Gold: which ones, what Gold then holds, and their release."""

import os

import pytest
from pyspark.sql import functions as F

from emporium.plans import quarantine
from emporium.plans.expected_sql import expected_sql
from helpers import assert_same


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_equals_expected_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(quarantine.quarantine_rows(spark, folder), folder, expected_sql("quarantine_rows"), "quarantine_rows")


def test_mended_rows_are_released_by_the_next_run(spark, small, tmp_path):
    location, root = f"{tmp_path}/gold", tmp_path / "landed"
    root.mkdir()
    for name in os.listdir(small):
        if name != "shop_sellers.parquet":
            (root / name).symlink_to(os.path.join(small, name))
    sellers = spark.read.parquet(f"{small}/shop_sellers.parquet")
    newest = sellers.agg(F.max("extracted_at")).first()[0]
    seller = sellers.where("seller_state is not null and seller_zip_code_prefix is not null").first()["seller_id"]
    later = sellers.where(F.col("seller_id") == seller).limit(1).withColumn("is_deleted", F.lit(0).cast("long"))
    # Two made-up versions of one seller: the first loses its city, the second has one again.
    broken, mended = [
        later.withColumns({"seller_city": F.lit(city).cast("string"), "updated_at": F.lit(newest) + F.expr(f"interval {day} day"), "extracted_at": F.lit(newest) + F.expr(f"interval {day} day")})
        for day, city in ((1, None), (2, "ouro preto"))
    ]
    seen = []
    for extra in (broken, broken.union(mended)):
        path = root / "shop_sellers.parquet"
        sellers.union(extra.select(*sellers.columns)).write.mode("overwrite").parquet(str(path))
        held = quarantine.build_checked_gold(spark, str(root), location).where(F.col("record_key") == seller)
        stored = spark.read.parquet(f"{location}/dim_seller").where(F.col("seller_id") == seller)
        seen.append(([r["column_name"] for r in held.collect()], [r["seller_city"] for r in stored.collect()]))
    assert seen == [(["seller_city"], []), ([], ["Ouro Preto"])]
