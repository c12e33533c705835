"""Landed carrier API pages: page statistics and flattening of nested shipments and events.

A page row holds ``data``, an array of shipment entries, and each entry nests its
``tracking_events``. Both levels are flattened with ``explode`` (an empty or NULL
array gives no row), which runs inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_TYPE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("status", StringType()),
        StructField("timestamp", StringType()),
        StructField("location", StringType()),
    ]
)

SHIPMENT_ENTRY_TYPE = StructType(
    [
        StructField("vendor_shipment_id", StringType()),
        StructField("tracking_number", StringType()),
        StructField("carrier", StringType()),
        StructField("status", StringType()),
        StructField("estimated_delivery", StringType()),
        StructField("last_updated", StringType()),
        StructField("tracking_events", ArrayType(EVENT_TYPE)),
    ]
)

# Schema of one landed page, used to read raw JSON pages without inference.
PAGE_SCHEMA = StructType(
    [
        StructField("page_file", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField(
            "pagination",
            StructType([StructField("total_records", LongType()), StructField("offset", LongType())]),
        ),
        StructField("data", ArrayType(SHIPMENT_ENTRY_TYPE)),
    ]
)


def page_statistics(pages: DataFrame) -> DataFrame:
    """Per page: shipment entries (0 for empty or NULL data) and the pagination fields."""
    return pages.select(
        "page_file",
        "fetched_at",
        _nonneg_size("data").cast("long").alias("shipments"),
        F.col("pagination.total_records").alias("total_records"),
        F.col("pagination.offset").alias("record_offset"),
    )


def _nonneg_size(c: str):
    # size() of NULL is -1 under legacy settings and NULL otherwise; both mean none.
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))


def flatten_shipments(pages: DataFrame) -> DataFrame:
    """One row per shipment entry of every page, repeats kept, text as landed."""
    e = pages.select("page_file", "fetched_at", F.explode("data").alias("s"))
    return e.select(
        "page_file",
        "fetched_at",
        "s.vendor_shipment_id",
        "s.tracking_number",
        "s.carrier",
        "s.status",
        "s.estimated_delivery",
        "s.last_updated",
        _nonneg_size("s.tracking_events").cast("int").alias("events"),
    )


def flatten_events(pages: DataFrame) -> DataFrame:
    """One row per nested tracking event, with its entry's two ids and its page."""
    s = pages.select("page_file", "fetched_at", F.explode("data").alias("s"))
    ev = s.select(
        "page_file",
        "fetched_at",
        F.col("s.vendor_shipment_id").alias("vendor_shipment_id"),
        F.col("s.tracking_number").alias("tracking_number"),
        F.explode("s.tracking_events").alias("e"),
    )
    return ev.select(
        "page_file",
        "fetched_at",
        "vendor_shipment_id",
        "tracking_number",
        F.col("e.event_id").alias("event_id"),
        F.col("e.status").alias("status"),
        F.col("e.timestamp").alias("timestamp"),
        F.col("e.location").alias("location"),
    )
