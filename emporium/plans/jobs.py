"""Runnable jobs of the shop model: each takes a session and the landed-tables root.

A job reads the landed tables it needs, does its work as Spark jobs, writes what
it owns under a fresh folder of the shared root and returns its result as a
DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.keyed_table import KeyedTable
from emporium.plans import gold, silver
from emporium.plans.model import ShopModel
from emporium.plans.publish import GOLD_TARGETS, load_silver, publish_gold, report_status_conflicts, utc_now
from emporium.plans.specs import SPECS
from emporium.session import new_location, new_run_id
from emporium.sources.landed import read_landed
from emporium.functions.time import ntz_literal


def _silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = SPECS[name]
    location = new_location(spark, f"silver-{name}")
    load_silver(spark, read_landed(spark, root, spec.source), spec, location, new_run_id())
    return KeyedTable(spark, f"{location}/{name}", spec.keys).read().select(*spec.columns)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customers from every landed customer extract, cleaned, tombstones kept."""
    return _silver(spark, root, "customers")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders from every landed order extract; status upper-cased."""
    return _silver(spark, root, "orders")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines; lines have no update time, so the latest landing wins."""
    return _silver(spark, root, "order_items")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "payments")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "products")


def silver_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "sellers")


def silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "reviews")


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current inventory from the stock snapshot files (the latest file wins), typed."""
    return _silver(spark, root, "inventory")


def silver_shipment(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "shipment")


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "geolocation")


def _api_silver(spark: SparkSession, root: str, name: str, entries: DataFrame, keys, stored, columns) -> DataFrame:
    location = new_location(spark, f"silver-{name}")
    table = KeyedTable(spark, f"{location}/{name}", keys, stored, ("fetched_at", "page_file"))
    changed_at = entries.agg(F.max("fetched_at")).first()[0]
    table.merge(
        entries,
        run_id=new_run_id(),
        processed_at=utc_now(),
        manifest_path=f"{location}/_manifest",
        table_name=name,
        changed_at=ntz_literal(changed_at) if changed_at else None,
    )
    return table.read().select(*columns)


def silver_shipment_vendor_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest carrier-reported status per tracking number from the landed API pages."""
    entries = silver.vendor_status_entries(ShopModel(spark, root).pages)
    return _api_silver(
        spark, root, "shipment_vendor_status", entries, ["tracking_number"], ["last_updated"], silver.VENDOR_STATUS_COLUMNS
    )


def silver_shipment_tracking_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per carrier tracking event, flattened from every landed page."""
    entries = silver.tracking_event_entries(ShopModel(spark, root).pages)
    return _api_silver(spark, root, "shipment_tracking_events", entries, ["event_id"], [], silver.TRACKING_EVENT_COLUMNS)


# Gold.


def _gold(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    target = GOLD_TARGETS[name]
    location = new_location(spark, f"gold-{name}")
    path = publish_gold(spark, df, target, location, new_run_id(), ntz_literal(utc_now()))
    return spark.read.parquet(path).select(*df.columns)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: every current customer; deleted ones stay, flagged."""
    return _gold(spark, "dim_customer", ShopModel(spark, root).dim_customer())


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: live current products."""
    return _gold(spark, "dim_product", ShopModel(spark, root).dim_product())


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, "dim_seller", ShopModel(spark, root).dim_seller())


def dim_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, "dim_inventory", ShopModel(spark, root).dim_inventory())


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: live order lines with their order, shipments, latest review and delivery measures."""
    return _gold(spark, "fact_sales", ShopModel(spark, root).fact_sales())


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, "fact_payments", ShopModel(spark, root).fact_payments())


def fact_shipment_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivery fact as of midnight after the newest landed carrier page."""
    return _gold(spark, "fact_shipment_delivery", ShopModel(spark, root).fact_shipment_delivery())


def fact_tracking_event(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, "fact_tracking_event", ShopModel(spark, root).fact_tracking_event())


def fact_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales mart, partitioned by purchase year and month."""
    return _gold(spark, "fact_sales_daily", ShopModel(spark, root).fact_sales_daily())


def inventory_summary(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Stock totals per warehouse and product.

    Groups whose rows disagree on status are reported; if ``strict``, they stop the build.
    """
    inventory = ShopModel(spark, root).dim_inventory()
    report_status_conflicts(spark, inventory, new_location(spark, "stock-conflicts"), strict)
    return _gold(spark, "inventory_summary", gold.inventory_summary(inventory))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each customer was in, and from when to when."""
    spec = SPECS["customers"]
    rows = silver.cleanse(read_landed(spark, root, spec.source).select(*spec.columns, "extracted_at"), spec)
    path = f"{new_location(spark, 'customer-history')}/customer_history"
    gold.customer_history(rows).write.parquet(path)
    return spark.read.parquet(path)


def shipment_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per-carrier shipment snapshot on the run date; earlier snapshots are kept."""
    return _gold(spark, "shipment_delivery_daily", ShopModel(spark, root).shipment_delivery_daily())


def payments_per_order(spark: SparkSession, root: str) -> DataFrame:
    return gold.payments_per_order(ShopModel(spark, root).current("payments"))


def latest_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    return gold.latest_review_per_order(ShopModel(spark, root).current("reviews"))


def latest_tracking_event(spark: SparkSession, root: str) -> DataFrame:
    return gold.latest_tracking_event(ShopModel(spark, root).tracking_events)
