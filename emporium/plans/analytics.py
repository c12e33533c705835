"""Business reports over the shop model: sales by region, seller delivery, stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import measures as M
from emporium.functions.time import parse_datetime
from emporium.plans.gold import money_sum
from emporium.plans.model import ShopModel
from emporium.plans.silver import live


def monthly_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and sales per customer state and purchase month.

    Lines join live orders, then the order's current customer (deleted customers
    kept, orders without one left out). Partial aggregation runs
    before the shuffle, so a hot state costs one row per map partition.
    """
    m = ShopModel(spark, root)
    lines = live(m.current("order_items")).select("order_id", "price", "freight_value")
    orders = live(m.current("orders")).select("order_id", "customer_id", "order_purchase_timestamp")
    customers = m.current("customers").select("customer_id", "customer_state")
    j = lines.join(orders, "order_id").join(customers, "customer_id")
    return j.groupBy(
        "customer_state",
        F.year("order_purchase_timestamp").alias("purchase_year"),
        F.month("order_purchase_timestamp").alias("purchase_month"),
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        money_sum(M.total_order_value(F.col("price"), F.col("freight_value"))).alias("sales"),
    )


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: lines, lines delivered after the estimated date, mean delivery days.

    One seller can hold a large share of all lines; the aggregation is partial on
    the map side, so that seller's rows are pre-summed before they shuffle.
    """
    m = ShopModel(spark, root)
    lines = live(m.current("order_items")).select("order_id", "seller_id")
    orders = live(m.current("orders")).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    j = lines.join(orders, "order_id")
    delivered = F.col("order_delivered_customer_date")
    late = F.to_date(delivered) > F.to_date("order_estimated_delivery_date")
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.avg(M.day_diff(delivered, F.col("order_purchase_timestamp"))).alias("avg_delivery_days"),
    )


def stock_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current inventory ids at or below their reorder level, not discontinued."""
    inv = ShopModel(spark, root).current("inventory")
    alert = (F.col("available_stock") <= F.col("reorder_level")) & ~F.col("inventory_status").eqNullSafe("DISCONTINUED")
    return inv.where(alert).select(
        "inventory_id",
        "warehouse_id",
        "product_id",
        "available_stock",
        "reorder_level",
        (F.col("reorder_level") - F.col("available_stock")).alias("shortfall"),
    )


def reconcile_payments_to_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose live paid total and live line total differ by more than a cent.

    Both sides are aggregated per order before the join, so the join is one row
    per order on each side whatever the number of lines or payments.
    """
    m = ShopModel(spark, root)
    money = "decimal(20,4)"
    paid = live(m.current("payments")).groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast(money)).alias("paid")
    )
    billed = live(m.current("order_items")).groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price").cast(money), F.lit(0)) + F.coalesce(F.col("freight_value").cast(money), F.lit(0))).alias(
            "billed"
        )
    )
    j = paid.join(billed, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("paid", F.lit(0)).alias("paid"),
        F.coalesce("billed", F.lit(0)).alias("billed"),
    )
    return j.where(F.abs(F.col("paid") - F.col("billed")) > 0.01).select(
        "order_id", F.col("paid").cast("double").alias("paid"), F.col("billed").cast("double").alias("billed")
    )


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """People (customer_unique_id) with at least two distinct live orders, and their first purchase."""
    m = ShopModel(spark, root)
    orders = live(m.current("orders")).select("order_id", "customer_id", "order_purchase_timestamp")
    customers = m.current("customers").select("customer_id", "customer_unique_id")
    j = orders.join(customers, "customer_id")
    per = j.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"), F.min("order_purchase_timestamp").alias("first_purchase")
    )
    return per.where(F.col("orders") >= 2)


def approx_distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per purchase date (HyperLogLog++, 1% error)."""
    orders = live(ShopModel(spark, root).current("orders"))
    return orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("buyers")
    )


def _seconds_of_day(ts):
    # Zone-less arithmetic: whole days from the dates plus the time-of-day difference.
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def approx_delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of shipping-to-delivery days per carrier.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 1000, rank
    error about 0.1%), so a dominant carrier never collects its values in one place.
    """
    s = ShopModel(spark, root).current("shipment")
    shipped = parse_datetime(F.col("shipped_timestamp"))
    delivered = parse_datetime(F.col("delivered_timestamp"))
    days = F.datediff(F.to_date(delivered), F.to_date(shipped)) + (_seconds_of_day(delivered) - _seconds_of_day(shipped)) / F.lit(86400.0)
    d = s.select("carrier_name", days.alias("days")).where(F.col("days").isNotNull())
    return d.groupBy("carrier_name").agg(
        F.percentile_approx("days", 0.5, 1000).alias("p50_days"),
        F.percentile_approx("days", 0.9, 1000).alias("p90_days"),
    )
