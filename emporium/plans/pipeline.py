"""Full build of every table: landed tables → current-state tables → Gold tables.

``build_gold_full`` builds the eleven Gold tables from what was written, guards them,
writes feeds before tables, and saves the Gold watermark last. Later landings are
applied by the daily run (``emporium.plans.daily``).
"""

from __future__ import annotations

import datetime as _dt
import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import ntz_literal
from emporium.operators import storage
from emporium.operators.keyed_table import KeyedTable
from emporium.plans import gold, silver
from emporium.plans.model import ShopModel
from emporium.plans.publish import GOLD_TARGETS, load_silver, publish_gold, report_status_conflicts, silver_table, utc_now
from emporium.plans.specs import API_SOURCE, DATABASE_TABLES, FILE_TABLES, SPECS
from emporium.session import new_location, new_run_id
from emporium.sources.landed import read_landed, read_table

WATERMARK_FILE = "_state/gold_watermark.json"


class SilverStore(ShopModel):
    """The shop model over written current-state tables instead of landed rows."""

    def __init__(self, spark: SparkSession, root: str, location: str):
        super().__init__(spark, root)
        self.location = location

    @functools.cache
    def current(self, name: str) -> DataFrame:
        spec = SPECS[name]
        return silver_table(self.spark, self.location, spec).read().select(*spec.columns)

    @functools.cached_property
    def vendor_status(self) -> DataFrame:
        return read_table(self.spark, f"{self.location}/shipment_vendor_status").select(*silver.VENDOR_STATUS_COLUMNS)

    @functools.cached_property
    def tracking_events(self) -> DataFrame:
        return read_table(self.spark, f"{self.location}/shipment_tracking_events").select(*silver.TRACKING_EVENT_COLUMNS)


def load_api_tables(spark: SparkSession, pages: DataFrame, location: str, run_id: str, manifest: bool = True) -> None:
    """Merge landed carrier pages into the vendor-status and tracking-event tables."""
    log = f"{location}/_manifest" if manifest else None
    changed_at = pages.agg(F.max("fetched_at")).first()[0]
    at = ntz_literal(changed_at) if changed_at is not None else None
    landing = ("fetched_at", "page_file")
    KeyedTable(spark, f"{location}/shipment_vendor_status", ["tracking_number"], ["last_updated"], landing).merge(
        silver.vendor_status_entries(pages), run_id=run_id, processed_at=utc_now(),
        manifest_path=log, table_name="shipment_vendor_status", changed_at=at,
    )
    KeyedTable(spark, f"{location}/shipment_tracking_events", ["event_id"], [], landing).merge(
        silver.tracking_event_entries(pages), run_id=run_id, processed_at=utc_now(),
        manifest_path=log, table_name="shipment_tracking_events", changed_at=at,
    )


def load_all_silver(spark: SparkSession, root: str, location: str, run_id: str, upto=None, after=None) -> None:
    """One Silver run: database extracts landed in (after, upto], and on a first run the files and pages."""
    for spec in DATABASE_TABLES:
        rows = read_landed(spark, root, spec.source)
        if after is not None:
            rows = rows.where(F.col("extracted_at") > ntz_literal(after))
        if upto is not None:
            rows = rows.where((F.col("extracted_at") <= ntz_literal(upto)) | F.col("extracted_at").isNull())
        load_silver(spark, rows, spec, location, f"{run_id}-{spec.name}")
    if after is None:
        for spec in FILE_TABLES:
            load_silver(spark, read_landed(spark, root, spec.source), spec, location, f"{run_id}-{spec.name}")
        load_api_tables(spark, read_landed(spark, root, API_SOURCE), location, f"{run_id}-api")


def newest_landing(spark: SparkSession, root: str, after: _dt.datetime | None = None):
    """The newest extracted_at over the database extracts (past ``after`` when given)."""
    parts = [read_landed(spark, root, s.source).select("extracted_at") for s in DATABASE_TABLES]
    rows = functools.reduce(DataFrame.unionByName, parts)
    if after is not None:
        rows = rows.where(F.col("extracted_at") > ntz_literal(after))
    return rows.agg(F.max("extracted_at")).first()[0]


def save_watermark(spark: SparkSession, location: str, value: _dt.datetime | None) -> None:
    storage.write_text(spark, f"{location}/{WATERMARK_FILE}", json.dumps({"watermark": value.isoformat() if value else None}))


def read_watermark(spark: SparkSession, location: str) -> _dt.datetime | None:
    text = storage.read_text(spark, f"{location}/{WATERMARK_FILE}")
    if not text:
        return None
    v = json.loads(text).get("watermark")
    return _dt.datetime.fromisoformat(v) if v else None


def publish_all(spark: SparkSession, model: ShopModel, location: str, run_id: str, strict: bool = False) -> None:
    """Guard and write all eleven Gold tables, each feed before its table.

    Stock groups whose rows disagree on status are reported. If ``strict``, they fail the
    inventory summary, after all other tables have been written. Marts are built from the
    written tables below them, so that no table is computed twice.
    """
    changed_at = ntz_literal(utc_now())

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = publish_gold(spark, df, GOLD_TARGETS[name], location, run_id, changed_at)
        return spark.read.schema(df.schema).parquet(path)

    as_of = model.as_of()
    publish("dim_customer", model.dim_customer())
    publish("dim_product", model.dim_product())
    publish("dim_seller", model.dim_seller())
    inventory = publish("dim_inventory", model.dim_inventory())
    sales = publish("fact_sales", model.fact_sales())
    publish("fact_payments", model.fact_payments())
    delivery = publish("fact_shipment_delivery", model.fact_shipment_delivery(as_of))
    publish("fact_tracking_event", model.fact_tracking_event())
    publish("fact_sales_daily", gold.fact_sales_daily(sales))
    publish("shipment_delivery_daily", gold.shipment_delivery_daily(delivery, as_of))
    report_status_conflicts(spark, inventory, location, strict)
    publish("inventory_summary", gold.inventory_summary(inventory))


def _summary(spark: SparkSession, location: str) -> DataFrame:
    parts = [
        read_table(spark, f"{location}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in GOLD_TARGETS
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def build_gold_full(
    spark: SparkSession, root: str, location: str | None = None, upto=None, strict: bool = False
) -> DataFrame:
    """Full build: every Silver table, then all Gold tables, then the watermark; rows per table."""
    location = location or new_location(spark, "gold-full")
    run_id = new_run_id()
    # Fixed before anything is read: what lands during the build is left to the next run.
    upto = newest_landing(spark, root) if upto is None else upto
    load_all_silver(spark, root, location, run_id, upto=upto)
    publish_all(spark, SilverStore(spark, root, location), location, run_id, strict)
    save_watermark(spark, location, upto)
    return _summary(spark, location)
