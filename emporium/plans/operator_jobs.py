"""Jobs that show one operator at work on a landed table, over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.buckets import bucket_of
from emporium.functions.text import clean_strings
from emporium.functions.time import parse_datetime
from emporium.operators.dedup import dedup_by_key, latest_by_key, newest_first, union_evolving
from emporium.plans.model import ShopModel
from emporium.plans.silver import live
from emporium.sources import api_pages
from emporium.sources.landed import read_landed


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every string column of the seller extracts loses leading and trailing spaces."""
    sellers = read_landed(spark, root, "shop_sellers").select("seller_id", "seller_city", "seller_state", "extracted_at")
    return clean_strings(sellers)


def standardize_case(spark: SparkSession, root: str) -> DataFrame:
    """Customer cities to title case and states to upper case, after trimming."""
    c = read_landed(spark, root, "shop_customers").select("customer_id", "customer_city", "customer_state", "extracted_at")
    return clean_strings(c, title=["customer_city"], upper=["customer_state"])


def hash_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The bucket (0..31) of every distinct order id."""
    ids = read_landed(spark, root, "shop_orders").select("order_id").distinct()
    return ids.withColumn("bucket", bucket_of("order_id"))


def flatten_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One row per shipment entry of every landed carrier page."""
    return api_pages.flatten_shipments(read_landed(spark, root, "carrier_pages"))


def api_pages_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per landed page: shipment entries and its pagination fields."""
    return api_pages.page_statistics(read_landed(spark, root, "carrier_pages"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per shipment time column: texts parsed, texts that failed, and NULLs (one scan)."""
    s = read_landed(spark, root, "shipments")
    aggs = []
    names = ["shipped_timestamp", "delivered_timestamp"]
    for c in names:
        parsed = parse_datetime(F.col(c))
        aggs += [
            F.count_if(parsed.isNotNull()).alias(f"{c}__parsed"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__failed"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    one = s.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__parsed").alias("parsed"),
                 F.col(f"{c}__failed").alias("failed"), F.col(f"{c}__nulls").alias("nulls"))
        for c in names
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def union_evolving_schema(spark: SparkSession, root: str) -> DataFrame:
    """Customer extracts landed before 2018 lack loyalty_points; a by-name union reads NULL there."""
    c = read_landed(spark, root, "shop_customers")
    cut = F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    older = c.where(F.col("extracted_at") < cut).select("customer_id", "extracted_at")
    newer = c.where(~(F.col("extracted_at") < cut) | F.col("extracted_at").isNull()).select(
        "customer_id", "loyalty_points", "extracted_at"
    )
    return union_evolving(older, newer).select("customer_id", "loyalty_points", "extracted_at")


def drop_soft_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Product ids whose current version is live (is_deleted NULL or 0)."""
    return live(ShopModel(spark, root).current("products")).select("product_id")


def latest_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw customer version per key: greatest updated_at (NULL last), then extracted_at."""
    c = read_landed(spark, root, "shop_customers")
    return latest_by_key(c, ["customer_id"], newest_first("updated_at", "extracted_at"))


def dedup_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """One raw geolocation row per (zip prefix, lat, lng)."""
    g = read_landed(spark, root, "geo_points")
    return dedup_by_key(g, ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])
