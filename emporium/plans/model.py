"""The shop model over landed tables: current-state tables and Gold rows as DataFrames.

``ShopModel`` reads each landed table once per session and derives the Silver
and Gold frames lazily, so a job that needs fact_sales and fact_sales_daily
plans one lineage and Catalyst prunes columns down to the scans.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import gold, silver
from emporium.plans.specs import API_SOURCE, SPECS
from emporium.sources.landed import read_landed


def as_of_after_last_fetch(pages: DataFrame) -> Column:
    """Default run date of the shipment facts: midnight after the newest landed page.

    Deriving it from the data keeps a rerun over the same pages identical.
    """
    return pages.select(F.date_add(F.to_date(F.max("fetched_at")), 1).cast("timestamp_ntz").alias("as_of"))


class ShopModel:
    """Lazily built Silver and Gold frames over the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @functools.cache
    def current(self, name: str) -> DataFrame:
        """The current-state table ``name`` (customers, orders, …) rebuilt from all landings."""
        spec = SPECS[name]
        return silver.current_state(self.landed(spec.source), spec)

    @functools.cached_property
    def pages(self) -> DataFrame:
        return self.landed(API_SOURCE)

    @functools.cached_property
    def vendor_status(self) -> DataFrame:
        return silver.vendor_status_current(self.pages)

    @functools.cached_property
    def tracking_events(self) -> DataFrame:
        return silver.tracking_events_current(self.pages)

    def as_of(self) -> Column:
        """The run date as a scalar subquery over the pages (a one-row aggregate)."""
        return F.lit(self.default_as_of()).cast("timestamp_ntz")

    @functools.cache
    def default_as_of(self):
        return as_of_after_last_fetch(self.pages).first()["as_of"]

    # Gold.

    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.current("customers"))

    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.current("products"))

    def dim_seller(self) -> DataFrame:
        return gold.dim_seller(self.current("sellers"))

    def dim_inventory(self) -> DataFrame:
        return gold.dim_inventory(self.current("inventory"))

    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.current("orders"), self.current("order_items"), self.current("shipment"), self.current("reviews")
        )

    def fact_payments(self) -> DataFrame:
        return gold.fact_payments(self.current("orders"), self.current("payments"))

    def fact_shipment_delivery(self, as_of: Column | None = None) -> DataFrame:
        return gold.fact_shipment_delivery(self.vendor_status, self.tracking_events, as_of if as_of is not None else self.as_of())

    def fact_tracking_event(self) -> DataFrame:
        return gold.fact_tracking_event(self.tracking_events)

    def fact_sales_daily(self) -> DataFrame:
        return gold.fact_sales_daily(self.fact_sales())

    def inventory_summary(self) -> DataFrame:
        return gold.inventory_summary(self.dim_inventory())

    def shipment_delivery_daily(self, as_of: Column | None = None) -> DataFrame:
        as_of = as_of if as_of is not None else self.as_of()
        return gold.shipment_delivery_daily(self.fact_shipment_delivery(as_of), as_of)
