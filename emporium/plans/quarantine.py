"""Gold tables without rows that miss a required value: those are held back, not the whole run.

Every run looks at the newest version of each row. A held row is therefore released as
soon as a later extract or file mends it, and no older version takes its place meanwhile.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.model import ShopModel
from emporium.plans.pipeline import publish_all
from emporium.plans.specs import SPECS
from emporium.session import new_location, new_run_id, side_by_side


def _all_but(name: str, *optional: str) -> tuple[str, ...]:
    return tuple(c for c in SPECS[name].columns if c not in (*SPECS[name].keys, *optional))


#: Columns without which a current row is held back; rows of other tables never are.
REQUIRED = {
    "customers": ("customer_unique_id", "customer_city", "customer_state"),
    "orders": ("customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
    "order_items": ("product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    "payments": ("payment_type", "payment_installments", "payment_value"),
    "reviews": ("review_score", "review_creation_date", "review_answer_timestamp"),
    "sellers": ("seller_zip_code_prefix", "seller_city", "seller_state"),
    "inventory": _all_but("inventory", "last_updated"),
    "shipment": _all_but("shipment", "shipped_timestamp", "delivered_timestamp"),
}


class CheckedModel(ShopModel):
    """The shop model over current rows that lack nothing; ``hold_back`` writes them and the held ones first."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        super().__init__(spark, root)
        self.folder = folder

    def hold_back(self) -> None:
        side_by_side([functools.partial(self._split, name) for name in REQUIRED])

    def _split(self, name: str) -> None:
        lacks = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[name]]))
        rows = super().current(name).withColumn("lacks", lacks).withColumn("held", F.size("lacks") > 0)
        rows.write.partitionBy("held").parquet(f"{self.folder}/{name}")

    def _rows(self, name: str, held: bool) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("held") == held)

    def current(self, name: str) -> DataFrame:
        return self._rows(name, False).select(*SPECS[name].columns) if name in REQUIRED else super().current(name)

    def held(self, name: str) -> DataFrame:
        """The held rows in full, with the columns that each ``lacks``."""
        return self._rows(name, True).drop("held")


def build_checked_gold(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Writes the held rows and all Gold tables without them under ``location``; one row per held row and column it lacks.

    A later call for the same location refreshes the Gold tables, and their change feeds
    tell which rows were released or newly held back.
    """
    run_id = new_run_id()
    model = CheckedModel(spark, root, f"{location}/current-{run_id}")
    model.hold_back()
    publish_all(spark, model, location, run_id)
    reports = [
        model.held(name).select(
            F.lit(SPECS[name].source).alias("table_name"), F.concat_ws("|", *SPECS[name].keys).alias("record_key"), F.explode("lacks").alias("column_name")
        )
        for name in REQUIRED
    ]
    return functools.reduce(DataFrame.unionByName, reports)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """What each current row lacks that was held out of a new set of Gold tables."""
    return build_checked_gold(spark, root, new_location(spark, "checked-gold"))
