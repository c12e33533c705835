"""Distributed running sums: positions in a global order without one big sort task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import shared_root


def settled(frame: DataFrame) -> DataFrame:
    """The rows kept in the cluster's shared checkpoint folder, so lost executors cost nothing."""
    spark = frame.sparkSession
    use_checkpoint_dir(spark)
    return frame.checkpoint()


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``checkpoint()`` write to the shared folder that the session's settings name."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def with_running_sum(rows: DataFrame, amount: Column, order: list[str], groups: list[str] | None = None, name: str = "start") -> DataFrame:
    """Adds the sum of ``amount`` over all earlier rows of a row's group.

    Rows are range-partitioned by group and order, so a group of any size spreads
    over many tasks; each task sums its own rows, and only the tasks' totals (one
    row for each task and group it holds) are summed in one place. ``order`` must
    tell the rows of a group apart.
    """
    groups = groups or []
    placed = settled(
        rows.withColumn("_amount", amount.cast("long")).repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id())
    )
    totals = placed.groupBy("_part", *groups).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_part", *[F.col(g).alias(f"_{g}") for g in groups], F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    same = [summed["_part"] == totals["_part"], *[summed[g].eqNullSafe(totals[f"_{g}"]) for g in groups]]
    joined = summed.join(F.broadcast(totals), same)
    return joined.select(*[summed[c] for c in rows.columns], (F.col("_before") + F.col("_within")).alias(name))


def small(frame: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Marks a stored table of narrow rows for broadcast if counting shows at most ``most`` of them.

    A larger table is returned as it is, and joined by shuffling.
    """
    return F.broadcast(frame) if frame.limit(most + 1).count() <= most else frame
