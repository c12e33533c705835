"""Declarative specs of the shop's current-state (Silver) tables.

A spec says where a table's rows land, what its key is, how versions of a key are
ordered and which cleansing rules apply. The build, merge, quality and streaming
code all read these specs, so a table is described once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.time import parse_date_or_datetime


@dataclass(frozen=True)
class TableSpec:
    """One current-state table.

    ``stored_order`` ranks versions by columns the table keeps (``updated_at``);
    ``landing_order`` ranks versions within one landing by columns it drops
    (``extracted_at``, ``source_file``). Written tables keep the latter under internal
    names, so merging batch by batch equals ranking all rows by both lists at once.
    """

    name: str
    source: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    stored_order: tuple[str, ...] = ()
    landing_order: tuple[str, ...] = ("extracted_at",)
    title: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    parsers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    manifest: bool = True
    versioned: bool = True
    bucket_keys: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        """Newest version first, NULLs last, over both ordering lists."""
        return [F.col(c).desc_nulls_last() for c in (*self.stored_order, *self.landing_order)]


# Types of the shop's columns; every other column is text.
COLUMN_TYPES = {
    "bigint": (
        "available_stock", "customer_zip_code_prefix", "geolocation_zip_code_prefix", "is_deleted", "loyalty_points",
        "order_item_id", "payment_installments", "payment_sequential", "product_description_lenght",
        "product_name_lenght", "product_photos_qty", "reorder_level", "reserved_stock", "review_pk", "review_score",
        "safety_stock", "seller_zip_code_prefix",
    ),
    "double": (
        "freight_value", "geolocation_lat", "geolocation_lng", "payment_value", "price", "product_height_cm",
        "product_length_cm", "product_weight_g", "product_width_cm", "shipping_cost",
    ),
    "timestamp_ntz": (
        "created_at", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", "order_purchase_timestamp", "review_answer_timestamp",
        "review_creation_date", "shipping_limit_date", "updated_at",
    ),
}


def column_type(name: str) -> str:
    return next((t for t, names in COLUMN_TYPES.items() if name in names), "string")


_EXTRACT = ("created_at", "updated_at", "is_deleted")

CUSTOMERS = TableSpec(
    name="customers",
    source="shop_customers",
    keys=("customer_id",),
    columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "loyalty_points",
        *_EXTRACT,
    ),
    stored_order=("updated_at",),
    title=("customer_city",),
    upper=("customer_state",),
    defaults={"loyalty_points": 0},
)

ORDERS = TableSpec(
    name="orders",
    source="shop_orders",
    keys=("order_id",),
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *_EXTRACT,
    ),
    stored_order=("updated_at",),
    upper=("order_status",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    bucket_keys=("order_id",),
    source="order_lines",
    keys=("order_id", "order_item_id"),
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "created_at",
        "is_deleted",
    ),
)

PAYMENTS = TableSpec(
    name="payments",
    bucket_keys=("order_id",),
    source="order_payments",
    keys=("order_id", "payment_sequential"),
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        *_EXTRACT,
    ),
    stored_order=("updated_at",),
    upper=("payment_type",),
)

PRODUCTS = TableSpec(
    name="products",
    source="shop_products",
    keys=("product_id",),
    columns=(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        *_EXTRACT,
    ),
    stored_order=("updated_at",),
)

SELLERS = TableSpec(
    name="sellers",
    source="shop_sellers",
    keys=("seller_id",),
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", *_EXTRACT),
    stored_order=("updated_at",),
    title=("seller_city",),
    upper=("seller_state",),
)

REVIEWS = TableSpec(
    name="reviews",
    bucket_keys=("order_id",),
    source="order_reviews",
    keys=("review_id", "order_id"),
    columns=(
        "review_pk",
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        *_EXTRACT,
    ),
    stored_order=("updated_at",),
)

INVENTORY = TableSpec(
    name="inventory",
    source="stock_levels",
    keys=("inventory_id",),
    columns=(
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
    ),
    landing_order=("source_file",),
    title=("warehouse_city",),
    upper=("warehouse_state", "inventory_status"),
    parsers={"last_updated": parse_date_or_datetime},
    manifest=False,
)

SHIPMENT = TableSpec(
    name="shipment",
    source="shipments",
    keys=("shipment_id",),
    columns=(
        "shipment_id",
        "tracking_number",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "warehouse_id",
        "warehouse_city",
        "warehouse_state",
        "carrier_name",
        "shipping_cost",
        "shipment_status",
        "shipped_timestamp",
        "delivered_timestamp",
    ),
    landing_order=("source_file",),
    title=("carrier_name", "warehouse_city"),
    upper=("warehouse_state", "shipment_status"),
    manifest=False,
)

GEOLOCATION = TableSpec(
    name="geolocation",
    source="geo_points",
    keys=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    landing_order=(),
    title=("geolocation_city",),
    upper=("geolocation_state",),
    manifest=False,
    versioned=False,
)

DATABASE_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS, REVIEWS)
FILE_TABLES = (INVENTORY, SHIPMENT, GEOLOCATION)
SPECS = {s.name: s for s in (*DATABASE_TABLES, *FILE_TABLES)}

# Landed tables of the shop, by kind.
DATABASE_SOURCES = tuple(s.source for s in DATABASE_TABLES)
FILE_SOURCES = tuple(s.source for s in FILE_TABLES)
API_SOURCE = "carrier_pages"
ALL_SOURCES = (*DATABASE_SOURCES, *FILE_SOURCES, API_SOURCE)

# Incremental column of each database table: order lines carry no update time.
INCREMENTAL_COLUMNS = {s.source: ("created_at" if s.name == "order_items" else "updated_at") for s in DATABASE_TABLES}
