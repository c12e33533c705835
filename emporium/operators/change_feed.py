"""Change feeds of keyed tables: classify, diff, publish and apply.

A feed row carries the table's columns (keys only for DELETE), ``operation``,
``pipeline_run_id`` and ``changed_at``. Each key has at most one operation per
run, and a DELETE is emitted only when the key's row is really gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.dedup import latest_by_key
from emporium.operators.keys import key_condition

FEED_PARTITIONS = ("pipeline_run_id", "operation")


def classify_against_target(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """INSERT when the key is absent from the target, else UPDATE; values are not compared."""
    known = target.select(*keys).distinct().withColumn("__known", F.lit(True))
    joined = incoming.join(known, list(keys), "left")
    op = F.when(F.col("__known").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE"))
    return joined.withColumn("operation", op).drop("__known")


def classify_from_manifest(manifest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's operation from its last manifest entry, so a retry gives the same answer."""
    order = [F.col("changed_at").desc(), F.col("run_id").desc()] if "run_id" in manifest.columns else [
        F.col("changed_at").desc()
    ]
    return latest_by_key(manifest.select(*keys, "operation", "changed_at", *(["run_id"] if "run_id" in manifest.columns else [])), keys, order).select(
        *keys, "operation"
    )


def diff(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that appeared (INSERT), changed in any column (UPDATE) or disappeared (DELETE).

    A full outer join on the key compares whole rows null-safely; unchanged keys
    give nothing. DELETE rows carry only the key, other columns NULL.
    """
    cols = after.columns
    if before is None:
        return after.withColumn("operation", F.lit("INSERT"))
    b = before.select(*[F.col(c).alias(f"__old_{c}") for c in cols])
    a = after.withColumn("__new", F.lit(True))
    b = b.withColumn("__old", F.lit(True))
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[f"__old_{k}"])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full_outer")
    same = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"__old_{c}"))
        same = e if same is None else same & e
    op = (
        F.when(F.col("__old").isNull(), F.lit("INSERT"))
        .when(F.col("__new").isNull(), F.lit("DELETE"))
        .when(~same, F.lit("UPDATE"))
    )
    j = j.withColumn("operation", op).where(F.col("operation").isNotNull())
    out = [
        (F.when(F.col("operation") == "DELETE", F.col(f"__old_{c}")).otherwise(F.col(c)) if c in keys
         else F.when(F.col("operation") == "DELETE", F.lit(None)).otherwise(F.col(c))).alias(c)
        for c in cols
    ]
    return j.select(*out, "operation")


def diff_groups(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``diff`` for tables where a key can hold several rows (one line, two shipments).

    Each key's rows are compared as a multiset through their count and the sum of
    64-bit row hashes, so no key's rows are ever gathered in one place. A changed
    key gives all its new rows as INSERT or UPDATE; a vanished key gives one
    key-only DELETE row.
    """
    cols = after.columns
    if before is None:
        return after.withColumn("operation", F.lit("INSERT"))

    def digest(df: DataFrame, tag: str) -> DataFrame:
        h = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{tag}_n"), F.sum(h).alias(f"{tag}_s"))

    a, b = digest(after, "a"), digest(before.select(*cols), "b")
    j = a.join(b, key_condition(a, b, keys, null_safe=True), "full_outer").select(
        *[F.coalesce(a[k], b[k]).alias(k) for k in keys], "a_n", "a_s", "b_n", "b_s"
    )
    op = (
        F.when(F.col("b_n").isNull(), F.lit("INSERT"))
        .when(F.col("a_n").isNull(), F.lit("DELETE"))
        .when(~(F.col("a_n").eqNullSafe(F.col("b_n")) & F.col("a_s").eqNullSafe(F.col("b_s"))), F.lit("UPDATE"))
    )
    changed = j.select(*keys, op.alias("operation")).where(F.col("operation").isNotNull())
    upserts = changed.where(F.col("operation") != "DELETE")
    rows = after.join(upserts, key_condition(after, upserts, keys, null_safe=True), "inner").select(
        *[after[c] for c in cols], upserts["operation"]
    )
    deletes = changed.where(F.col("operation") == "DELETE").select(
        *[(F.col(c) if c in keys else F.lit(None).cast(after.schema[c].dataType)).alias(c) for c in cols], "operation"
    )
    return rows.unionByName(deletes)


def stamp(changes: DataFrame, run_id: str, changed_at: Column) -> DataFrame:
    return changes.withColumns({"pipeline_run_id": F.lit(run_id), "changed_at": changed_at})


def write_feed(changes: DataFrame, feed_path: str, rebalance: bool = True) -> None:
    """Append a run's feed rows; a retry of the run replaces its own partitions only.

    ``rebalance`` gathers rows that lie scattered over many tasks into few files.
    """
    (
        (changes.hint("rebalance", *FEED_PARTITIONS) if rebalance else changes)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FEED_PARTITIONS)
        .parquet(feed_path)
    )


def apply_feed(replica: DataFrame | None, feed: DataFrame, keys: Sequence[str], run_order: Column) -> DataFrame:
    """Merge feed rows into a replica: INSERT and UPDATE set the row, DELETE removes the key.

    Only the rows of each key's last run matter, picked by ``run_order`` (newest
    first) with a window, so the merge is one shuffle whatever the number of runs.
    A key can have several rows there (one line, two shipments).
    """
    data_cols = [c for c in feed.columns if c not in ("operation", "pipeline_run_id", "changed_at", "run_ordinal")]
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(run_order))
    last = feed.withColumn("__run", newest).where("__run = 1").drop("__run")
    upserts = last.where(F.col("operation") != "DELETE").select(*data_cols)
    if replica is None:
        return upserts
    touched = last.select(*keys)
    kept = replica.join(touched, key_condition(replica, touched, keys, null_safe=True), "left_anti")
    return kept.select(*data_cols).unionByName(upserts)
