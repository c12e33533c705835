"""The shop's star schema (Gold): dimensions, facts and marts as pure DataFrame functions.

Each builder takes current-state tables and returns the Gold rows; reading,
guarding and writing live in ``emporium.plans.publish``. Full and incremental
builds call the same builders, the incremental one on the affected keys only.
Builders with a ``by`` parameter also take several states of the tables at once, told
apart by those columns (never NULL), and give the Gold rows of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import measures as M
from emporium.functions.time import parse_datetime
from emporium.operators.dedup import latest_by_key
from emporium.operators.run_history import RUN, STATE, UNTIL, totals_at_steps
from emporium.plans.silver import live

# Money is summed as a decimal, so a total does not depend on the order rows arrive in.
MONEY = "decimal(20,4)"


def money_sum(c: Column) -> Column:
    return F.sum(c.cast(MONEY)).cast("double")


def money_avg(c: Column) -> Column:
    return F.try_divide(money_sum(c), F.count(c))


# Dimensions.

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "loyalty_points",
    "is_deleted",
)
DIM_PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
DIM_SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
DIM_INVENTORY_COLUMNS = (
    "inventory_id",
    "warehouse_id",
    "warehouse_city",
    "warehouse_state",
    "product_id",
    "available_stock",
    "reserved_stock",
    "safety_stock",
    "reorder_level",
    "inventory_status",
    "last_updated",
)


def dim_customer(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every current customer; a deleted one stays, flagged by ``is_deleted``."""
    return customers.select(*by, *DIM_CUSTOMER_COLUMNS)


def customer_history(versions: DataFrame) -> DataFrame:
    """Periods of unchanged customer data from all cleaned versions; they leave no gap and don't overlap.

    Versions are ordered by ``updated_at`` (NULL first, an unknown start); of those with one
    time the last extract counts. A version that lands late thus finds its place in the
    past, and a repeated one changes nothing.
    """
    state = [c for c in DIM_CUSTOMER_COLUMNS if c != "customer_id"]
    deleted = F.when(F.col("is_deleted").eqNullSafe(1), 1).otherwise(0).cast("long")
    rows = versions.select("customer_id", *state, "updated_at", "extracted_at").withColumn("is_deleted", deleted)
    rows = latest_by_key(rows, ["customer_id", "updated_at"], [F.col("extracted_at").desc()])
    in_time = Window.partitionBy("customer_id").orderBy(F.col("updated_at").asc_nulls_first())
    values = F.struct(*state)
    rows = rows.withColumn("_begins", ~values.eqNullSafe(F.lag(values).over(in_time))).where("_begins")
    following = F.lead(F.lit(True)).over(in_time)
    return rows.select(
        "customer_id", *state, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to"), following.isNull().alias("is_current")
    )


def dim_product(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return live(products).select(*by, *DIM_PRODUCT_COLUMNS)


def dim_seller(sellers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return live(sellers).select(*by, *DIM_SELLER_COLUMNS)


def dim_inventory(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return inventory.select(*by, *DIM_INVENTORY_COLUMNS)


# Sales fact.

FACT_SALES_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "shipping_limit_date",
    "price",
    "freight_value",
    "carrier_name",
    "shipping_cost",
    "shipment_status",
    "shipped_timestamp",
    "delivered_timestamp",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
    "total_order_value",
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "delivery_days",
    "delivery_delay_days",
    "late_delivery_flag",
    "review_category",
)


def latest_review_per_order(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The newest live review of each order: greatest answer time, NULL last, then review_id."""
    cols = [*by, "order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp"]
    order = [F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").desc_nulls_last()]
    return latest_by_key(live(reviews).select(*cols), [*by, "order_id"], order, total_order=True)


def fact_sales(
    orders: DataFrame, items: DataFrame, shipment: DataFrame, reviews: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """One row per live order line with its live order, shipments and latest review.

    Lines without a live order drop (inner join). Shipments join left on the line
    key, so a line with two shipments gives two rows. The review is one per order,
    chosen before the join so the join cannot multiply lines.
    """
    o = live(orders).select(
        *by,
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    i = live(items).select(
        *by, "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    )
    s = shipment.select(
        *by,
        "order_id",
        "order_item_id",
        "carrier_name",
        "shipping_cost",
        "shipment_status",
        parse_datetime(F.col("shipped_timestamp")).alias("shipped_timestamp"),
        parse_datetime(F.col("delivered_timestamp")).alias("delivered_timestamp"),
    )
    r = latest_review_per_order(reviews, by).drop("review_id")
    order = [*by, "order_id"]
    lines = i.join(o, order).join(s, [*order, "order_item_id"], "left").join(r, order, "left")
    delivered = F.col("order_delivered_customer_date")
    delay = M.day_diff(delivered, F.col("order_estimated_delivery_date"))
    return lines.withColumns(
        {
            "total_order_value": M.total_order_value(F.col("price"), F.col("freight_value")),
            "purchase_date": F.to_date("order_purchase_timestamp"),
            "purchase_year": F.year("order_purchase_timestamp"),
            "purchase_month": F.month("order_purchase_timestamp"),
            "delivery_days": M.day_diff(delivered, F.col("order_purchase_timestamp")),
            "delivery_delay_days": delay,
            "late_delivery_flag": M.late_delivery_flag(delivered, delay),
            "review_category": M.review_category(F.col("review_score")),
        }
    ).select(*by, *FACT_SALES_COLUMNS)


# Payment fact.


def payments_per_order(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Live payments combined per order: sorted distinct types, summed installments and value.

    ``collect_set`` holds at most the handful of distinct payment types per order,
    so the aggregation buffer is bounded whatever the number of payments.
    """
    p = live(payments)
    return p.groupBy(*by, "order_id").agg(
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_type"),
        F.sum("payment_installments").alias("payment_installments"),
        money_sum(F.col("payment_value")).alias("payment_value"),
        F.count(F.lit(1)).alias("payments"),
    )


FACT_PAYMENTS_COLUMNS = (
    "order_id",
    "customer_id",
    "payment_type",
    "payment_installments",
    "payment_value",
    "order_status",
    "order_purchase_timestamp",
    "purchase_date",
    "purchase_year",
    "purchase_month",
)


def fact_payments(orders: DataFrame, payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per live order that has a live payment."""
    o = live(orders).select(*by, "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    joined = payments_per_order(payments, by).join(o, [*by, "order_id"])
    return joined.withColumns(
        {
            "purchase_date": F.to_date("order_purchase_timestamp"),
            "purchase_year": F.year("order_purchase_timestamp"),
            "purchase_month": F.month("order_purchase_timestamp"),
        }
    ).select(*by, *FACT_PAYMENTS_COLUMNS)


# Shipment facts.


def latest_tracking_event(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Newest event per tracking number: greatest time, NULL last, then greatest event id."""
    order = [F.col("event_timestamp").desc_nulls_last(), F.col("event_id").desc_nulls_last()]
    latest = latest_by_key(
        events.select(*by, "tracking_number", "event_id", "location", "event_timestamp"),
        [*by, "tracking_number"],
        order,
        total_order=True,
    )
    return latest.select(
        *by,
        "tracking_number",
        "event_id",
        F.col("location").alias("current_location"),
        F.col("event_timestamp").alias("last_event_timestamp"),
    )


FACT_SHIPMENT_DELIVERY_COLUMNS = (
    "tracking_number",
    "vendor_shipment_id",
    "carrier",
    "status",
    "estimated_delivery",
    "last_updated",
    "current_location",
    "last_event_timestamp",
    "is_delivered",
    "is_in_transit",
    "is_delayed",
    "delivery_delay_days",
)


def fact_shipment_delivery(status: DataFrame, events: DataFrame, as_of: Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per tracked shipment: latest status, latest event and delay flags at ``as_of``."""
    latest = latest_tracking_event(events, by).drop("event_id")
    latest = latest.withColumnsRenamed({c: f"_{c}" for c in (*by, "tracking_number")})
    same = status["tracking_number"].eqNullSafe(latest["_tracking_number"])
    for c in by:
        same = same & (status[c] == latest[f"_{c}"])
    joined = status.join(latest, same, "left")
    return joined.withColumns(
        {
            "is_delivered": M.is_delivered(F.col("status")),
            "is_in_transit": M.is_in_transit(F.col("status")),
            "is_delayed": M.is_delayed(F.col("status"), F.col("estimated_delivery"), as_of),
            "delivery_delay_days": M.day_diff(F.col("last_event_timestamp"), F.col("estimated_delivery")),
        }
    ).select(*by, *FACT_SHIPMENT_DELIVERY_COLUMNS)


FACT_TRACKING_EVENT_COLUMNS = (
    "event_id",
    "tracking_number",
    "vendor_shipment_id",
    "status",
    "event_timestamp",
    "location",
    "event_date",
)


def fact_tracking_event(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_timestamp")).select(*by, *FACT_TRACKING_EVENT_COLUMNS)


# Marts.

FACT_SALES_DAILY_COLUMNS = (
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "total_orders",
    "total_items_sold",
    "total_sales",
    "average_order_value",
    "total_freight",
    "average_delivery_days",
    "late_deliveries",
)


def fact_sales_daily(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per purchase date: distinct orders, lines, money totals and per-line averages.

    Every order status counts, and averages are per line, not per order.
    """
    return (
        sales.groupBy(*by, "purchase_date", "purchase_year", "purchase_month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count(F.lit(1)).alias("total_items_sold"),
            money_sum(F.col("total_order_value")).alias("total_sales"),
            money_avg(F.col("total_order_value")).alias("average_order_value"),
            money_sum(F.col("freight_value")).alias("total_freight"),
            F.avg("delivery_days").alias("average_delivery_days"),
            F.count_if(F.col("late_delivery_flag") == "Yes").alias("late_deliveries"),
        )
        .select(*by, *FACT_SALES_DAILY_COLUMNS)
    )


def fact_sales_daily_at_steps(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """``fact_sales_daily`` as it stood at each of the given steps of the purchase dates.

    ``sales`` holds versions of orders: all lines of one version came and went together. Sums
    are kept as exact numbers, so a total is the same however many changes led to it.
    """
    money = {"value": F.col("total_order_value").cast(MONEY), "freight": F.col("freight_value").cast(MONEY)}
    counted = {**money, "days": F.col("delivery_days").cast("long")}
    orders = sales.groupBy("purchase_date", "order_id", RUN, UNTIL).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("late_delivery_flag") == "Yes").alias("late"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in counted.items()],
        *[F.count(c).alias(f"{n}_known") for n, c in counted.items()],
    ).withColumn("orders", F.lit(1).cast("long"))
    sums = ["orders", "lines", "late", *counted, *[f"{n}_known" for n in counted]]
    totals = totals_at_steps(orders, dates, ["purchase_date"], sums).where("lines > 0")

    def total(name: str) -> Column:
        return F.when(F.col(f"{name}_known") > 0, F.col(name).cast("double"))

    return totals.select(
        *STATE,
        "purchase_date",
        F.year("purchase_date").alias("purchase_year"),
        F.month("purchase_date").alias("purchase_month"),
        F.col("orders").alias("total_orders"),
        F.col("lines").alias("total_items_sold"),
        total("value").alias("total_sales"),
        F.try_divide(total("value"), F.col("value_known")).alias("average_order_value"),
        total("freight").alias("total_freight"),
        F.try_divide(total("days"), F.col("days_known")).alias("average_delivery_days"),
        F.col("late").alias("late_deliveries"),
    )


INVENTORY_SUMMARY_COLUMNS = (
    "warehouse_id",
    "warehouse_city",
    "warehouse_state",
    "product_id",
    "total_available_stock",
    "total_reserved_stock",
    "total_safety_stock",
    "reorder_level",
    "inventory_status",
    "last_updated",
)


def inventory_summary(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stock totals per (warehouse_id, product_id); NULL is a group value like any other."""
    return (
        inventory.groupBy(*by, "warehouse_id", "product_id")
        .agg(
            F.min("warehouse_city").alias("warehouse_city"),
            F.min("warehouse_state").alias("warehouse_state"),
            F.sum("available_stock").alias("total_available_stock"),
            F.sum("reserved_stock").alias("total_reserved_stock"),
            F.sum("safety_stock").alias("total_safety_stock"),
            F.max("reorder_level").alias("reorder_level"),
            F.min("inventory_status").alias("inventory_status"),
            F.max("last_updated").alias("last_updated"),
        )
        .select(*by, *INVENTORY_SUMMARY_COLUMNS)
    )


def status_conflicts(inventory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(warehouse_id, product_id) groups whose rows disagree on a non-NULL status."""
    return (
        inventory.groupBy(*by, "warehouse_id", "product_id")
        .agg(F.count_distinct("inventory_status").alias("statuses"))
        .where(F.col("statuses") > 1)
    )


SHIPMENT_DELIVERY_DAILY_COLUMNS = (
    "snapshot_date",
    "carrier",
    "total_shipments",
    "delivered_shipments",
    "in_transit_shipments",
    "delayed_shipments",
    "avg_delivery_delay_days",
)


def shipment_delivery_daily(delivery: DataFrame, as_of: Column, by: Sequence[str] = ()) -> DataFrame:
    """Snapshot of all shipments per carrier, dated on the run date ``as_of``."""
    return (
        delivery.groupBy(*by, "carrier")
        .agg(
            F.count_distinct("tracking_number").alias("total_shipments"),
            F.sum("is_delivered").cast("long").alias("delivered_shipments"),
            F.sum("is_in_transit").cast("long").alias("in_transit_shipments"),
            F.sum("is_delayed").cast("long").alias("delayed_shipments"),
            F.avg("delivery_delay_days").alias("avg_delivery_delay_days"),
        )
        .withColumn("snapshot_date", F.to_date(as_of))
        .select(*by, *SHIPMENT_DELIVERY_DAILY_COLUMNS)
    )
