"""Quality jobs over the landed and modelled tables: single checks, suites and reports.

Single checks answer one question each (how many rows break this rule?) with one
aggregate. The suites evaluate every rule of a layer and write the dated report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import trim_spaces
from emporium.operators import quality as Q
from emporium.plans import gold, rules
from emporium.plans.model import ShopModel
from emporium.plans.publish import utc_now
from emporium.plans.silver import live
from emporium.plans.specs import ALL_SOURCES
from emporium.session import new_location
from emporium.sources.landed import read_landed


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("order_status", F.upper(trim_spaces(F.col("order_status"))))


def _per_column(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.unpivot([], names, "column_name", "violations")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Shipment ids that occur in more than one landed row (keys, not surplus rows)."""
    return Q.duplicated_keys(read_landed(spark, root, "shipments"), ["shipment_id"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per required order column, over the raw order extracts."""
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"]
    one = Q.count_violations(read_landed(spark, root, "shop_orders"), {c: Q.not_null_violation(c) for c in cols})
    return _per_column(one, cols)


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Shipment identifiers whose stored length differs from the expected one."""
    lengths = {"shipment_id": 12, "tracking_number": 17, "product_id": 32, "seller_id": 32}
    one = Q.count_violations(
        read_landed(spark, root, "shipments"), {c: Q.length_violation(c, n) for c, n in lengths.items()}
    )
    return _per_column(one, list(lengths))


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses outside the allowed list after trimming and upper-casing."""
    df = _status(read_landed(spark, root, "shop_orders"))
    return Q.count_violations(df, {"violations": Q.allowed_violation("order_status", rules.ORDER_STATUSES)})


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation points with latitude or longitude out of range (NaN fails)."""
    df = read_landed(spark, root, "geo_points")
    one = Q.count_violations(
        df,
        {
            "geolocation_lat": Q.range_violation("geolocation_lat", -90, 90),
            "geolocation_lng": Q.range_violation("geolocation_lng", -180, 180),
        },
    )
    return _per_column(one, ["geolocation_lat", "geolocation_lng"])


def check_greater_than(spark: SparkSession, root: str) -> DataFrame:
    """Products whose name length is not positive (NULL passes)."""
    df = read_landed(spark, root, "shop_products")
    return Q.count_violations(df, {"violations": Q.greater_than_violation("product_name_lenght", 0)})


def check_required_when(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders without a customer delivery date."""
    df = _status(read_landed(spark, root, "shop_orders"))
    v = Q.required_when_violation("order_status", "order_delivered_customer_date", ["DELIVERED"])
    return Q.count_violations(df, {"violations": v})


def check_timestamp_order(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders that reached the customer before the carrier got them."""
    df = _status(read_landed(spark, root, "shop_orders"))
    v = Q.timestamp_order_violation(
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_status", ["DELIVERED"]
    )
    return Q.count_violations(df, {"violations": v})


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count and PASS/FAIL (non-empty) for each landed shop table."""
    parts = [read_landed(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in ALL_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("row_count") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def check_single_valued(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse and product groups whose current inventory rows disagree on status."""
    inv = ShopModel(spark, root).current("inventory")
    return gold.status_conflicts(inv).agg(F.count(F.lit(1)).alias("violations"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Live order lines whose product or seller is not a live current product or seller."""
    m = ShopModel(spark, root)
    lines = live(m.current("order_items"))
    prod = Q.count_orphans(lines, live(m.current("products")), "product_id")
    sell = Q.count_orphans(lines, live(m.current("sellers")), "seller_id")
    return prod.select(F.lit("product").alias("rule"), "violations").unionByName(
        sell.select(F.lit("seller").alias("rule"), "violations")
    )


def check_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales mart totals against the sales fact, per measure."""
    m = ShopModel(spark, root)
    sales = m.fact_sales()
    return rules.sales_reconciliation(sales, gold.fact_sales_daily(sales))


def violation_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 payments breaking the value or installment rule, ordered by key.

    The limit is the feature: a sample for a report. ``orderBy(...).limit(20)`` plans
    as a top-k, so each partition keeps 20 rows and only those move.
    """
    p = read_landed(spark, root, "order_payments")
    bad = p.where((F.col("payment_value") < 0) | (F.col("payment_installments") < 1))
    return (
        bad.select("order_id", "payment_sequential", "payment_value", "payment_installments", "extracted_at")
        .orderBy("order_id", "payment_sequential", "extracted_at")
        .limit(20)
    )


def _suite_report(spark: SparkSession, results: DataFrame, job: str, label: str) -> DataFrame:
    run_time = utc_now()
    report = Q.report_rows(results, "shop", job, run_time)
    folder = new_location(spark, label)
    path = Q.write_report(report, folder, run_time.date())
    if path is None:
        return report.limit(0)
    return spark.read.option("header", True).csv(path)


def silver_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 130 Silver rules over the ten current-state tables; writes and returns the dated report."""
    results = rules.run_silver_suite(spark, ShopModel(spark, root).current)
    return _suite_report(spark, results, "validate_silver", "quality-silver")


def gold_tables(model: ShopModel) -> dict[str, DataFrame]:
    """The eight checked Gold tables. The sales fact and the inventory dimension feed
    several rules each, so they are checkpointed once (a reliable checkpoint in the
    shared checkpoint folder) instead of being derived again for every rule family."""
    from emporium.session import shared_root

    shared_root(model.spark)
    sales = model.fact_sales().checkpoint(eager=True)
    inv = model.dim_inventory().checkpoint(eager=True)
    return {
        "dim_customer": model.dim_customer(),
        "dim_product": model.dim_product(),
        "dim_seller": model.dim_seller(),
        "dim_inventory": inv,
        "fact_sales": sales,
        "fact_payments": model.fact_payments(),
        "fact_sales_daily": gold.fact_sales_daily(sales),
        "inventory_summary": gold.inventory_summary(inv),
    }


def gold_tables_names() -> list[str]:
    return [
        "dim_customer", "dim_product", "dim_seller", "dim_inventory",
        "fact_sales", "fact_payments", "fact_sales_daily", "inventory_summary",
    ]


def gold_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 53 Gold rules, reconciliations and foreign keys included; writes and returns the report."""
    results = rules.run_gold_suite(spark, gold_tables(ShopModel(spark, root)))
    return _suite_report(spark, results, "validate_gold", "quality-gold")


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The dated CSV report of the Silver rules, as written (one row per rule)."""
    return silver_quality_suite(spark, root)


def validate_silver(spark: SparkSession, model: ShopModel, report_folder: str, enforce: bool = True) -> DataFrame:
    """Run the Silver rules, write the dated report, then stop on a failed CRITICAL rule."""
    run_time = utc_now()
    report = Q.report_rows(rules.run_silver_suite(spark, model.current), "shop", "validate_silver", run_time)
    path = Q.write_report(report, report_folder, run_time.date())
    written = spark.read.option("header", True).csv(path) if path else report.limit(0)
    if enforce:
        Q.quality_gate(written, Q.SILVER_BLOCKING)
    return written


def validate_gold(spark: SparkSession, tables: dict[str, DataFrame], report_folder: str, enforce: bool = True) -> DataFrame:
    """Run the Gold rules, write the dated report, then stop on a failed CRITICAL or ERROR rule."""
    run_time = utc_now()
    report = Q.report_rows(rules.run_gold_suite(spark, tables), "shop", "validate_gold", run_time)
    path = Q.write_report(report, report_folder, run_time.date())
    written = spark.read.option("header", True).csv(path) if path else report.limit(0)
    if enforce:
        Q.quality_gate(written, Q.GOLD_BLOCKING)
    return written


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Payments conformed to the shop's column types; failed conversions counted per column."""
    from emporium.sources.extracts import conform_types as conform

    types = {
        "order_id": "varchar", "payment_sequential": "int", "payment_type": "varchar",
        "payment_installments": "tinyint", "payment_value": "decimal", "created_at": "datetime",
        "updated_at": "datetime", "is_deleted": "tinyint", "legacy_note": "varchar", "extracted_at": "geometry",
    }
    _, failures = conform(read_landed(spark, root, "order_payments"), types)
    return failures
