"""The shop's quality rules: 130 over the ten current-state tables, 53 over Gold.

Rules are data; ``emporium.operators.quality`` evaluates them with one aggregate
per table for the row rules and one grouping per key for uniqueness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.measures import LATE_FLAG_LABELS, REVIEW_CATEGORY_LABELS
from emporium.functions.time import parse_datetime
from emporium.operators import quality as Q
from emporium.operators.quality import CRITICAL, ERROR, WARNING, Rule
from emporium.plans.specs import SPECS

# Two-letter codes of the 27 Brazilian federative units.
STATES = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]
# Allowed values after cleaning (upper case; CANCELED with one L for orders, two for shipments).
ORDER_STATUSES = ["APPROVED", "CANCELED", "CREATED", "DELIVERED", "INVOICED", "PROCESSING", "SHIPPED", "UNAVAILABLE"]
PAYMENT_TYPES = ["BOLETO", "CREDIT_CARD", "DEBIT_CARD", "NOT_DEFINED", "VOUCHER"]
INVENTORY_STATUSES = ["DISCONTINUED", "IN_STOCK", "LOW_STOCK", "OUT_OF_STOCK"]
SHIPMENT_STATUSES = ["CANCELLED", "DELIVERED", "PACKED", "SHIPPED"]
# Order statuses that imply an approval.
APPROVED_STATUSES = ["APPROVED", "PROCESSING", "INVOICED", "SHIPPED", "DELIVERED"]


def _nn(table: str, *cols: str, severity: str = CRITICAL) -> list[Rule]:
    return [Q.not_null(table, c, severity) for c in cols]


def silver_rules() -> dict[str, list[Rule]]:
    """The 130 Silver rules by table: 68 CRITICAL, 50 ERROR, 12 WARNING."""
    t = "customers"
    customers = [
        *_nn(t, "customer_id", "customer_unique_id", "customer_city", "customer_state"),
        Q.exact_length(t, "customer_id", 32),
        Q.allowed(t, "customer_state", STATES),
        Q.in_range(t, "loyalty_points", minimum=0),
    ]
    t = "orders"
    orders = [
        *_nn(t, "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
        Q.exact_length(t, "order_id", 32),
        Q.allowed(t, "order_status", ORDER_STATUSES),
        Q.required_when(t, "order_status", "order_delivered_customer_date", ["DELIVERED"]),
        Q.required_when(t, "order_status", "order_delivered_carrier_date", ["DELIVERED"]),
        Q.required_when(t, "order_status", "order_approved_at", APPROVED_STATUSES),
        Q.ordered(t, "order_purchase_timestamp", "order_approved_at", "purchase_before_approval"),
        Q.ordered(
            t, "order_approved_at", "order_delivered_carrier_date", "approval_before_carrier",
            "order_status", ["SHIPPED", "DELIVERED"],
        ),
        Q.ordered(
            t, "order_delivered_carrier_date", "order_delivered_customer_date", "carrier_before_customer",
            "order_status", ["DELIVERED"],
        ),
        Q.ordered(t, "order_purchase_timestamp", "order_estimated_delivery_date", "purchase_before_estimate"),
    ]
    t = "order_items"
    items = [
        *_nn(t, "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
        Q.exact_length(t, "order_id", 32),
        Q.exact_length(t, "product_id", 32),
        Q.exact_length(t, "seller_id", 32),
        Q.in_range(t, "price", minimum=0),
        Q.in_range(t, "freight_value", minimum=0),
        Q.in_range(t, "order_item_id", minimum=1),
    ]
    t = "products"
    products = [
        *_nn(t, "product_id"),
        Q.exact_length(t, "product_id", 32),
        Q.greater_than(t, "product_name_lenght", 0),
        Q.in_range(t, "product_photos_qty", minimum=1),
        Q.in_range(t, "product_description_lenght", minimum=0),
        Q.in_range(t, "product_weight_g", minimum=0),
        Q.in_range(t, "product_length_cm", minimum=0),
        Q.in_range(t, "product_height_cm", minimum=0),
        Q.in_range(t, "product_width_cm", minimum=0),
        Q.not_null(t, "product_category_name", WARNING),
    ]
    t = "payments"
    payments = [
        *_nn(t, "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        Q.exact_length(t, "order_id", 32),
        Q.allowed(t, "payment_type", PAYMENT_TYPES),
        Q.in_range(t, "payment_sequential", minimum=1),
        Q.in_range(t, "payment_installments", minimum=0),
        Q.in_range(t, "payment_value", minimum=0),
    ]
    t = "sellers"
    sellers = [
        *_nn(t, "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        Q.exact_length(t, "seller_id", 32),
        Q.allowed(t, "seller_state", STATES),
        Q.in_range(t, "seller_zip_code_prefix", minimum=0),
    ]
    t = "reviews"
    reviews = [
        *_nn(t, "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"),
        Q.exact_length(t, "review_id", 32),
        Q.exact_length(t, "order_id", 32),
        Q.in_range(t, "review_score", 1, 5),
        Q.ordered(t, "review_creation_date", "review_answer_timestamp", "creation_before_answer", severity=ERROR),
    ]
    t = "inventory"
    inventory = [
        *_nn(
            t, "inventory_id", "warehouse_id", "warehouse_city", "warehouse_state", "product_id", "available_stock",
            "reserved_stock", "safety_stock", "reorder_level", "inventory_status",
        ),
        Q.exact_length(t, "inventory_id", 9),
        Q.exact_length(t, "product_id", 32),
        Q.allowed(t, "warehouse_state", STATES),
        Q.allowed(t, "inventory_status", INVENTORY_STATUSES),
        Q.in_range(t, "available_stock", minimum=0),
        Q.in_range(t, "reserved_stock", minimum=0),
        Q.in_range(t, "safety_stock", minimum=0),
        Q.in_range(t, "reorder_level", minimum=0),
        Q.not_null(t, "last_updated", WARNING),
    ]
    t = "shipment"
    shipped = parse_datetime(F.col("shipped_timestamp"))
    delivered = parse_datetime(F.col("delivered_timestamp"))
    shipment = [
        *_nn(
            t, "shipment_id", "tracking_number", "order_id", "order_item_id", "product_id", "seller_id", "warehouse_id",
            "warehouse_city", "warehouse_state", "carrier_name", "shipping_cost", "shipment_status",
        ),
        Q.exact_length(t, "shipment_id", 12),
        Q.exact_length(t, "tracking_number", 17),
        Q.exact_length(t, "product_id", 32),
        Q.exact_length(t, "seller_id", 32),
        Q.allowed(t, "warehouse_state", STATES),
        Q.allowed(t, "shipment_status", SHIPMENT_STATUSES),
        Q.in_range(t, "shipping_cost", minimum=0),
        Q.required_when(t, "shipment_status", "shipped_timestamp", ["SHIPPED", "DELIVERED"]),
        Q.required_when(t, "shipment_status", "delivered_timestamp", ["DELIVERED"]),
        Q.ordered(t, shipped, delivered, "shipped_before_delivered"),
    ]
    t = "geolocation"
    geolocation = [
        *_nn(t, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
        Q.allowed(t, "geolocation_state", STATES),
        Q.in_range(t, "geolocation_zip_code_prefix", minimum=0),
        Q.in_range(t, "geolocation_lat", -90, 90),
        Q.in_range(t, "geolocation_lng", -180, 180),
    ]
    out = {
        "customers": customers,
        "orders": orders,
        "order_items": items,
        "products": products,
        "payments": payments,
        "sellers": sellers,
        "reviews": reviews,
        "inventory": inventory,
        "shipment": shipment,
        "geolocation": geolocation,
    }
    for name, rules in out.items():
        rules.append(Q.unique(name, SPECS[name].keys))
    return out


def gold_rules(purchase_years: tuple[int, int] = (2016, 2018)) -> dict[str, list[Rule]]:
    """The 53 Gold rules by table (reconciliations and foreign keys are evaluated separately)."""
    lo, hi = purchase_years
    rules = {
        "dim_customer": [Q.not_empty("dim_customer"), Q.unique("dim_customer", ["customer_id"]), *_nn("dim_customer", "customer_id")],
        "dim_product": [Q.not_empty("dim_product"), Q.unique("dim_product", ["product_id"]), *_nn("dim_product", "product_id")],
        "dim_seller": [Q.not_empty("dim_seller"), Q.unique("dim_seller", ["seller_id"]), *_nn("dim_seller", "seller_id")],
        "dim_inventory": [
            Q.not_empty("dim_inventory"),
            Q.unique("dim_inventory", ["inventory_id"]),
            *_nn("dim_inventory", "inventory_id", "warehouse_id", "product_id"),
        ],
        "fact_sales": [
            Q.not_empty("fact_sales"),
            Q.unique("fact_sales", ["order_id", "order_item_id"]),
            *_nn("fact_sales", "order_id", "customer_id", "product_id", "seller_id", "purchase_year", "purchase_month"),
            Q.in_range("fact_sales", "total_order_value", minimum=0),
            Q.in_range("fact_sales", "delivery_days", minimum=0),
            Q.in_range("fact_sales", "purchase_year", lo, hi),
            Q.in_range("fact_sales", "review_score", 1, 5),
            Q.allowed("fact_sales", "late_delivery_flag", LATE_FLAG_LABELS, WARNING),
            Q.allowed("fact_sales", "review_category", REVIEW_CATEGORY_LABELS, WARNING),
        ],
        "fact_payments": [
            Q.not_empty("fact_payments"),
            Q.unique("fact_payments", ["order_id"]),
            *_nn("fact_payments", "order_id", "customer_id", "payment_type", "purchase_year", "purchase_month"),
            Q.in_range("fact_payments", "payment_value", minimum=0),
        ],
        "fact_sales_daily": [Q.not_empty("fact_sales_daily"), Q.unique("fact_sales_daily", ["purchase_date"])],
        "inventory_summary": [
            Q.not_empty("inventory_summary"),
            Q.unique("inventory_summary", ["warehouse_id", "product_id"]),
        ],
    }
    cross = [
        *[Rule("fact_sales", f"fact_sales_daily.reconcile_{m}", CRITICAL, "reconcile") for m in
          ("total_sales", "total_orders", "total_items_sold", "total_freight", "late_deliveries")],
        *[Rule("dim_inventory", f"inventory_summary.reconcile_{m}", CRITICAL, "reconcile") for m in
          ("total_available_stock", "total_reserved_stock", "total_safety_stock")],
        *[Rule("fact_sales", f"fact_sales.{fk}.foreign_key", CRITICAL, "foreign_key") for fk in
          ("customer_id", "product_id", "seller_id")],
        Rule("fact_payments", "fact_payments.customer_id.foreign_key", CRITICAL, "foreign_key"),
        Rule("fact_payments", "fact_payments.order_id.has_sales_lines", WARNING, "foreign_key"),
    ]
    rules["_cross"] = cross
    return rules


def sales_reconciliation(sales: DataFrame, daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """fact_sales against fact_sales_daily, one row per measure with both totals as text."""
    money = "decimal(38,4)"
    d = sales.groupBy(*by).agg(
        F.round(F.sum(F.col("total_order_value").cast(money)), 2).cast("string").alias("total_sales"),
        F.count_distinct("order_id").cast("string").alias("total_orders"),
        F.count(F.lit(1)).cast("string").alias("total_items_sold"),
        F.round(F.sum(F.col("freight_value").cast(money)), 2).cast("string").alias("total_freight"),
        F.count_if(F.col("late_delivery_flag") == "Yes").cast("string").alias("late_deliveries"),
    )
    m = daily.groupBy(*by).agg(
        F.round(F.sum(F.col("total_sales").cast(money)), 2).cast("string").alias("total_sales"),
        F.sum("total_orders").cast("string").alias("total_orders"),
        F.sum("total_items_sold").cast("string").alias("total_items_sold"),
        F.round(F.sum(F.col("total_freight").cast(money)), 2).cast("string").alias("total_freight"),
        F.sum("late_deliveries").cast("string").alias("late_deliveries"),
    )
    measures = ["total_sales", "total_orders", "total_items_sold", "total_freight", "late_deliveries"]
    dl = d.unpivot([*by], measures, "measure", "detail")
    ml = m.unpivot([*by], measures, "measure", "mart")
    j = dl.join(ml, [*by, "measure"])
    status = F.when(F.col("detail").eqNullSafe(F.col("mart")), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return j.select(*by, "measure", "detail", "mart", status.alias("status"))


def stock_reconciliation(inventory: DataFrame, summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    measures = {"total_available_stock": "available_stock", "total_reserved_stock": "reserved_stock",
                "total_safety_stock": "safety_stock"}
    d = inventory.groupBy(*by).agg(*[F.sum(src).cast("string").alias(m) for m, src in measures.items()])
    k = summary.groupBy(*by).agg(*[F.sum(m).cast("string").alias(m) for m in measures])
    j = d.unpivot([*by], list(measures), "measure", "detail").join(k.unpivot([*by], list(measures), "measure", "mart"), [*by, "measure"])
    status = F.when(F.col("detail").eqNullSafe(F.col("mart")), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return j.select(*by, "measure", "detail", "mart", status.alias("status"))


def _as_planned(results: DataFrame, name: str) -> DataFrame:
    return results


def run_silver_suite(
    spark: SparkSession,
    current: Callable[[str], DataFrame],
    states: DataFrame | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = _as_planned,
) -> DataFrame:
    """Results of the 130 Silver rules over the current-state tables (tombstones included).

    With ``states`` the tables hold several states, and every one gets its own results.
    ``keep`` may store each table's results under a name and return them as stored: the suite
    then runs table by table, instead of as one query over all of them.
    """
    rules = silver_rules()
    by = states.columns if states is not None else ()
    parts = [keep(Q.evaluate_table(current(name), rs, by), name) for name, rs in rules.items()]
    actual = parts[0]
    for p in parts[1:]:
        actual = actual.unionByName(p)
    return Q.with_verdicts(spark, actual, [r for rs in rules.values() for r in rs], states)


def run_gold_suite(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    purchase_years=(2016, 2018),
    states: DataFrame | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = _as_planned,
) -> DataFrame:
    """Results of the 53 Gold rules over the given Gold tables, for each of the states if they hold several.

    ``keep`` may store results part by part, as in ``run_silver_suite``.
    """
    by = states.columns if states is not None else ()
    rules = gold_rules(purchase_years)
    cross = rules.pop("_cross")
    parts = [keep(Q.evaluate_table(tables[name], rs, by), name) for name, rs in rules.items()]

    def as_actual(one: DataFrame) -> DataFrame:
        return one.select(*by, "measure", F.when(F.col("status") == "PASS", F.lit("0")).otherwise(F.lit("1")).alias("actual"))

    sales = as_actual(sales_reconciliation(tables["fact_sales"], tables["fact_sales_daily"], by)).select(
        *by, F.concat(F.lit("fact_sales_daily.reconcile_"), F.col("measure")).alias("validation_name"), "actual"
    )
    stock = as_actual(stock_reconciliation(tables["dim_inventory"], tables["inventory_summary"], by)).select(
        *by, F.concat(F.lit("inventory_summary.reconcile_"), F.col("measure")).alias("validation_name"), "actual"
    )
    parts += [keep(sales, "sales_reconciliation"), keep(stock, "stock_reconciliation")]
    fks = [
        ("fact_sales", "customer_id", "dim_customer", "customer_id", "fact_sales.customer_id.foreign_key"),
        ("fact_sales", "product_id", "dim_product", "product_id", "fact_sales.product_id.foreign_key"),
        ("fact_sales", "seller_id", "dim_seller", "seller_id", "fact_sales.seller_id.foreign_key"),
        ("fact_payments", "customer_id", "dim_customer", "customer_id", "fact_payments.customer_id.foreign_key"),
        ("fact_payments", "order_id", "fact_sales", "order_id", "fact_payments.order_id.has_sales_lines"),
    ]
    for child, fk, parent, pk, name in fks:
        n = Q.count_orphans(tables[child], tables[parent], fk, pk, by)
        parts.append(keep(n.select(*by, F.lit(name).alias("validation_name"), F.col("violations").cast("string").alias("actual")), name))
    actual = parts[0]
    for p in parts[1:]:
        actual = actual.unionByName(p)
    all_rules = [r for rs in rules.values() for r in rs] + cross
    return Q.with_verdicts(spark, actual, all_rules, states)
