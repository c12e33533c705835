"""Writing Silver and Gold tables: keyed merges, guarded Gold writes and change feeds."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.buckets import bucket_of
from emporium.operators import storage
from emporium.operators.change_feed import diff, diff_groups, stamp, write_feed
from emporium.operators.keyed_table import BUCKET, KeyedTable, MergeResult
from emporium.plans.gold import status_conflicts
from emporium.plans.silver import cleanse, distinct_points
from emporium.plans.specs import TableSpec, column_type
from emporium.sources.landed import read_table


class DuplicateKeyError(RuntimeError):
    """A Gold table would hold a key twice; the build stops before writing it."""


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def batch_changed_at(batch: DataFrame, column: str) -> Column:
    """The batch's newest landing time, as a scalar subquery evaluated with the write."""
    return batch.select(F.max(column)).scalar()


def silver_table(spark: SparkSession, location: str, spec: TableSpec) -> KeyedTable:
    return KeyedTable(
        spark, f"{location}/{spec.name}", spec.keys, spec.stored_order, spec.landing_order,
        bucket_keys=spec.bucket_keys or None,
    )


def evolved_columns(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns, NULL where the batch lacks one, then every new column it brings."""
    known = list(dict.fromkeys((*spec.columns, *spec.landing_order)))
    missing = {c: F.lit(None).cast(column_type(c)) for c in spec.columns if c not in landed.columns}
    new = [c for c in landed.columns if c not in known]
    return landed.withColumns(missing).select(*known, *new)


def load_silver(
    spark: SparkSession,
    landed: DataFrame,
    spec: TableSpec,
    location: str,
    run_id: str,
    processed_at: _dt.datetime | None = None,
    observe: bool = False,
    manifest: bool = True,
) -> MergeResult | None:
    """Cleanse one landed batch and merge it into the table ``spec.name`` under ``location``.

    Columns that the source adds reach the table, and older rows read NULL there; a
    column that the batch lacks is NULL in its rows. Tables with a manifest log every incoming key with its operation, dated by
    the batch's newest landing time.
    """
    cleaned = cleanse(evolved_columns(landed, spec), spec)
    if not spec.versioned:
        cleaned = distinct_points(cleaned, spec)
    changed_at = batch_changed_at(landed, "extracted_at") if "extracted_at" in landed.columns else None
    return silver_table(spark, location, spec).merge(
        cleaned,
        run_id=run_id,
        processed_at=processed_at or utc_now(),
        manifest_path=f"{location}/_manifest" if spec.manifest and manifest else None,
        table_name=spec.name,
        changed_at=changed_at,
        observe=observe,
    )


def report_status_conflicts(spark: SparkSession, inventory: DataFrame, location: str, strict: bool = False) -> None:
    """Writes the stock groups whose rows disagree on status; if ``strict``, raises when there are any."""
    path = f"{location}/_reports/stock_status_conflicts"
    status_conflicts(inventory).write.mode("overwrite").parquet(path)
    if strict and not spark.read.parquet(path).isEmpty():
        raise ValueError("inventory_summary: a warehouse and product group has more than one inventory_status")


@dataclass
class GoldTarget:
    """Where and how one Gold table is written."""

    name: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    bucketed: bool = True
    guard_unique: bool = True
    replace_partitions_only: bool = False


def guard_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Stop the build when a key occurs twice (NULL is a key like any other)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"{name}: duplicate key on {', '.join(keys)}")


def publish_gold(
    spark: SparkSession,
    df: DataFrame,
    target: GoldTarget,
    location: str,
    run_id: str,
    changed_at: Column,
) -> str:
    """Guard, write the feed, then the table; returns the table path.

    The feed is the difference to the table as stored before this run and is
    written first, so a failure can never leave a table change without its feed.
    The rows are computed once and staged: guard, feed and table all read them there.
    """
    stage = f"{location}/_staging/{target.name}-{run_id}"
    parts = (BUCKET,) if target.bucketed else target.partition_by
    out = df.withColumn(BUCKET, bucket_of(*target.keys)) if target.bucketed else df
    try:
        # Rebalance on the partition columns: one file per small partition, several tasks for a big one.
        out.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(stage)
        return _publish_staged(spark, spark.read.schema(out.schema).parquet(stage), df.columns, target, location, run_id, changed_at)
    finally:
        storage.delete(spark, stage)


def _publish_staged(
    spark: SparkSession, out: DataFrame, columns: Sequence[str], target: GoldTarget, location: str, run_id: str, changed_at: Column
) -> str:
    path = f"{location}/{target.name}"
    parts = (BUCKET,) if target.bucketed else target.partition_by
    df = out.select(*columns)
    if target.guard_unique and target.keys:
        guard_unique(df, target.keys, target.name)
    before = read_table(spark, path).drop(BUCKET) if storage.exists(spark, f"{path}/_SUCCESS") else None
    if before is not None and target.replace_partitions_only:
        # Only the partitions this run rewrites are compared; older ones stay as they are.
        before = before.join(df.select(*parts).distinct(), list(parts), "left_semi")
    if target.keys:
        changes = diff(before, df, target.keys) if target.guard_unique else diff_groups(before, df, target.keys)
        # A first feed holds every row as staged, in files of a good size already.
        write_feed(stamp(changes, run_id, changed_at), f"{location}/_feed/{target.name}", rebalance=before is not None)
    writer = out.write.mode("overwrite")
    if target.replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)
    return path


GOLD_TARGETS = {
    "dim_customer": GoldTarget("dim_customer", ("customer_id",)),
    "dim_product": GoldTarget("dim_product", ("product_id",)),
    "dim_seller": GoldTarget("dim_seller", ("seller_id",)),
    "dim_inventory": GoldTarget("dim_inventory", ("inventory_id",)),
    "fact_sales": GoldTarget("fact_sales", ("order_id", "order_item_id"), guard_unique=False),
    "fact_payments": GoldTarget("fact_payments", ("order_id",)),
    "fact_shipment_delivery": GoldTarget("fact_shipment_delivery", ("tracking_number",)),
    "fact_tracking_event": GoldTarget("fact_tracking_event", ("event_id",)),
    "fact_sales_daily": GoldTarget(
        "fact_sales_daily", ("purchase_date",), partition_by=("purchase_year", "purchase_month"), bucketed=False
    ),
    "inventory_summary": GoldTarget("inventory_summary", ("warehouse_id", "product_id")),
    "shipment_delivery_daily": GoldTarget(
        "shipment_delivery_daily",
        ("snapshot_date", "carrier"),
        partition_by=("snapshot_date",),
        bucketed=False,
        replace_partitions_only=True,
    ),
}
