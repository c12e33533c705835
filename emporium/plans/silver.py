"""Current-state (Silver) tables: cleanse landed rows and keep the newest version per key.

``current_state`` is the full rebuild of a table from every landed row. The
incremental path (``emporium.operators.keyed_table``) merges one landing at a time
with the same ordering, so both give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import clean_strings
from emporium.functions.time import parse_event_time
from emporium.operators.dedup import latest_by_key
from emporium.plans.specs import TableSpec
from emporium.sources.api_pages import flatten_events, flatten_shipments


def cleanse(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim strings, apply the spec's case rules, defaults and parsers."""
    out = clean_strings(df, title=spec.title, upper=spec.upper, defaults=spec.defaults)
    if spec.parsers:
        out = out.withColumns({c: p(F.col(c)) for c, p in spec.parsers.items() if c in out.columns})
    return out


def current_state(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Newest cleansed version per key over all landed rows, in the spec's columns."""
    needed = [*spec.columns, *[c for c in spec.landing_order if c not in spec.columns]]
    cleaned = cleanse(landed.select(*needed), spec)
    if not spec.versioned:
        return distinct_points(cleaned, spec)
    return latest_by_key(cleaned, spec.keys, spec.order()).select(*spec.columns)


def distinct_points(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key when rows carry no version: exact copies collapse first.

    ``distinct`` aggregates on the map side, so many copies of a hot key shrink
    before the shuffle; the per-key pick then sees only the distinct spellings.
    When spellings of one key differ, the smallest comes first.
    """
    rest = [c for c in spec.columns if c not in spec.keys]
    order = [F.col(c).asc_nulls_last() for c in rest]
    return latest_by_key(cleaned.select(*spec.columns).distinct(), spec.keys, order, total_order=False)


def live(df: DataFrame) -> DataFrame:
    """Rows that are not tombstones: only ``is_deleted = 1`` is deleted, NULL and 0 are live."""
    return df.where(~F.col("is_deleted").eqNullSafe(1))


# Carrier API tables.

VENDOR_STATUS_COLUMNS = (
    "vendor_shipment_id",
    "tracking_number",
    "carrier",
    "status",
    "estimated_delivery",
    "last_updated",
)
TRACKING_EVENT_COLUMNS = (
    "vendor_shipment_id",
    "tracking_number",
    "event_id",
    "status",
    "event_timestamp",
    "location",
)


def vendor_status_entries(pages: DataFrame) -> DataFrame:
    """Every shipment entry, trimmed and with parsed times, plus its page's ordering columns."""
    flat = flatten_shipments(pages).drop("events")
    flat = clean_strings(flat)
    return flat.withColumns(
        {
            "estimated_delivery": F.when(
                F.col("estimated_delivery").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                F.col("estimated_delivery").try_cast("timestamp_ntz"),
            ),
            "last_updated": parse_event_time(F.col("last_updated")),
        }
    )


def vendor_status_current(pages: DataFrame) -> DataFrame:
    """Latest carrier-reported entry per tracking number (NULL is one key)."""
    entries = vendor_status_entries(pages)
    order = [F.col("last_updated").desc_nulls_last(), F.col("fetched_at").desc(), F.col("page_file").desc()]
    return latest_by_key(entries, ["tracking_number"], order).select(*VENDOR_STATUS_COLUMNS)


def tracking_event_entries(pages: DataFrame) -> DataFrame:
    ev = clean_strings(flatten_events(pages))
    return ev.withColumn("event_timestamp", parse_event_time(F.col("timestamp"))).drop("timestamp")


def tracking_events_current(pages: DataFrame) -> DataFrame:
    """One row per event id, from the page fetched last (then the greatest page name)."""
    order = [F.col("fetched_at").desc(), F.col("page_file").desc()]
    return latest_by_key(tracking_event_entries(pages), ["event_id"], order).select(*TRACKING_EVENT_COLUMNS)
