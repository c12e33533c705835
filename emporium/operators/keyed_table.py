"""Keyed current-state tables on plain Parquet, partitioned into hash buckets of the key.

``KeyedTable.merge`` applies one landed batch:

1. find the buckets the batch touches (at most ``buckets`` values reach the driver);
2. read only those buckets of the stored table (partition pruning);
3. keep the newest version per key over stored and incoming rows; the landing
   columns stay with each row under internal names, so of two equal versions the
   one landed later wins, also when an old batch is delivered again;
4. stage the merged buckets and the change manifest under the run id;
5. replace exactly the touched buckets (dynamic partition overwrite) and remove
   buckets that the batch emptied.

Untouched buckets keep their files. A retry of the same run id reuses what was
staged, so a batch rerun after a failure at any step gives the same table and
the same manifest. Row counts of the load are observed on the staging write
itself rather than by extra passes over the data.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.functions.buckets import DEFAULT_BUCKETS, bucket_of
from emporium.functions.time import ntz_literal
from emporium.operators import storage
from emporium.operators.dedup import latest_by_key, union_evolving
from emporium.operators.keys import anti_join_keys, key_condition
from emporium.sources.landed import read_table

BUCKET = "_bucket"
RUN_ID = "_silver_run_id"
PROCESSED_AT = "_silver_processed_at"
LANDED = "_landed_"
_ARRIVAL = "__arrival"
PROPERTIES = "_table.json"


@dataclass
class MergeResult:
    run_id: str
    touched_buckets: list[int]
    emptied_buckets: list[int]
    metrics: dict[str, int] = field(default_factory=dict)


def _observed(obs: Observation) -> dict[str, int]:
    # An empty batch can be optimized away entirely, and then nothing was observed.
    try:
        return dict(obs.get)
    except Exception:
        return {}


class KeyedTable:
    """A current-state table at ``path``: one row per key, bucketed on the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        stored_order: Sequence[str] = (),
        landing_order: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
        bucket_keys: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.stored_order = list(stored_order)
        self.landing_order = list(landing_order)
        self.buckets = buckets
        # Bucketing on a prefix of the key (order_id for order lines) keeps all rows
        # of one order in one bucket, so lookups by that prefix prune buckets too.
        self.bucket_keys = list(bucket_keys) if bucket_keys else list(self.keys)
        # A written table's bucketing is a property of the table: readers and later
        # merges use the stored one, whatever this handle was opened with.
        stored = storage.read_text(spark, f"{self.path}/{PROPERTIES}")
        if stored:
            props = json.loads(stored)
            self.buckets = int(props["buckets"])
            self.bucket_keys = list(props["bucket_keys"])

    def _save_properties(self) -> None:
        props = {"keys": self.keys, "buckets": self.buckets, "bucket_keys": self.bucket_keys}
        storage.write_text(self.spark, f"{self.path}/{PROPERTIES}", json.dumps(props))

    # Reading.

    def exists(self) -> bool:
        return any(n.startswith(f"{BUCKET}=") for n in storage.list_children(self.spark, self.path))

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path)

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Stored rows of the given buckets only; the filter prunes whole directories."""
        return self.read().where(F.col(BUCKET).isin(list(buckets)))

    def lookup(self, key_df: DataFrame) -> DataFrame:
        """Current rows for a key set, reading only the buckets those keys hash to.

        The key set may name the whole key or just the bucket columns. Without
        any key the result is empty but keeps the table's schema.
        """
        on = [k for k in self.keys if k in key_df.columns]
        if not set(self.bucket_keys) <= set(on):
            raise ValueError(f"lookup needs the bucket columns {self.bucket_keys}")
        wanted = key_df.select(*on).distinct()
        if not self.exists():
            return wanted.limit(0)
        buckets = self._buckets_of(wanted)
        if not buckets:
            return self.read().limit(0)
        return self.read_buckets(buckets).join(wanted, on, "left_semi")

    def bucket_column(self) -> Column:
        return bucket_of(*self.bucket_keys, buckets=self.buckets)

    def _buckets_of(self, df: DataFrame) -> list[int]:
        # At most ``self.buckets`` distinct values: a proven bound on what reaches the driver.
        return sorted(r[0] for r in df.select(self.bucket_column().alias(BUCKET)).distinct().collect())

    # Writing.

    def _order(self, columns: Sequence[str]) -> list[Column]:
        landed = [LANDED + c for c in self.landing_order if LANDED + c in columns]
        return [*[F.col(c).desc_nulls_last() for c in (*self.stored_order, *landed)], F.col(_ARRIVAL).desc()]

    def merge(
        self,
        batch: DataFrame,
        run_id: str,
        processed_at: _dt.datetime,
        manifest_path: str | None = None,
        table_name: str | None = None,
        deleted_keys: DataFrame | None = None,
        changed_at: Column | None = None,
        observe: bool = False,
        null_safe_deletes: bool = False,
    ) -> MergeResult | None:
        """Merge one batch; ``None`` when the batch (and the delete list) is empty.

        With ``observe`` the load's row counts are taken on the staging write itself
        (rows read, keys after dedup, tombstones) and returned in the result. Deleted
        keys never match NULL unless ``null_safe_deletes`` (for tables where NULL is a
        group value, such as summaries).
        """
        spark = self.spark
        committed = f"{self.path}/_committed/run_id={run_id}"
        if storage.exists(spark, committed):
            # This run already finished: delivering it again changes nothing.
            return MergeResult(run_id, [], [], {})
        stage = f"{self.path}/_staging/run_id={run_id}"
        staged_rows = f"{stage}/rows"
        batch = batch.withColumn(BUCKET, self.bucket_column())
        existed = self.exists()
        first_load = not existed and deleted_keys is None and not storage.exists(spark, f"{staged_rows}/_SUCCESS")
        if first_load:
            if batch.isEmpty():
                return None
            touched_list: list[int] = []
        else:
            touched = set(self._buckets_of(batch))
            if deleted_keys is not None:
                touched |= set(self._buckets_of(deleted_keys))
            if not touched:
                return None
            touched_list = sorted(touched)

        read_obs = Observation("rows_read")
        cur_obs = Observation("rows_current")
        counted = batch.observe(read_obs, F.count(F.lit(1)).alias("rows_read")) if observe else batch
        landing = [c for c in self.landing_order if c in batch.columns]
        within = [F.col(c).desc_nulls_last() for c in (*self.stored_order, *landing)]
        incoming = latest_by_key(counted, self.keys, within).withColumnsRenamed({c: LANDED + c for c in landing})
        if observe:
            incoming = incoming.observe(
                cur_obs,
                F.count(F.lit(1)).alias("rows_current"),
                F.count_if(F.col("is_deleted").eqNullSafe(1)).alias("tombstones")
                if "is_deleted" in batch.columns
                else F.lit(0).alias("tombstones"),
            )
        incoming = incoming.withColumns({RUN_ID: F.lit(run_id), PROCESSED_AT: ntz_literal(processed_at)})
        changed = changed_at if changed_at is not None else ntz_literal(processed_at)

        if first_load:
            # Nothing is stored yet: without a manifest the table is written in place. With
            # one, the batch is ranked once and staged, and both read it there. A marker records
            # the manifest, so a retry after a partial failure does not log the keys again.
            marker, staged = f"{stage}/manifest.done", False
            if manifest_path is not None and not storage.exists(spark, marker):
                self._write_buckets(incoming, staged_rows, dynamic=False)
                incoming, staged = spark.read.schema(incoming.schema).parquet(staged_rows), True
                flag = F.col("is_deleted").eqNullSafe(1) if "is_deleted" in batch.columns else F.lit(False)
                rows = incoming.select(
                    *self.keys,
                    F.when(flag, F.lit("DELETE")).otherwise(F.lit("INSERT")).alias("operation"),
                    F.lit(table_name or "").alias("table_name"),
                    F.lit(run_id).alias("run_id"),
                    changed.alias("changed_at"),
                ).withColumn("change_date", F.to_date("changed_at"))
                self._append_manifest(rows, manifest_path)
                storage.write_text(spark, marker, run_id)
            self._save_properties()
            self._write_buckets(incoming, self.path, rebalance=not staged)
            storage.write_text(spark, committed, "")
            storage.delete(spark, stage)
            metrics = {**_observed(read_obs), **_observed(cur_obs)} if observe else {}
            return MergeResult(run_id, [], [], metrics)

        observed = False
        if not storage.exists(spark, f"{staged_rows}/_SUCCESS"):
            incoming = incoming.withColumn(_ARRIVAL, F.lit(1))
            if existed:
                stored = self.read_buckets(touched_list).withColumn(_ARRIVAL, F.lit(0))
                combined = union_evolving(stored, incoming)
            else:
                combined = incoming
            merged = latest_by_key(combined, self.keys, self._order(combined.columns), total_order=False)
            if deleted_keys is not None:
                merged = anti_join_keys(merged, deleted_keys, self.keys, null_safe=null_safe_deletes)
            merged = merged.drop(_ARRIVAL)
            self._write_buckets(merged, staged_rows, dynamic=False)
            observed = observe
        marker = f"{stage}/manifest.done"
        if manifest_path is not None and not storage.exists(spark, marker):
            # Written in place before the table: the stored table is still the "before"
            # state here, and the marker keeps a retry from logging the keys twice.
            has_rows = any(n.startswith(f"{BUCKET}=") for n in storage.list_children(spark, staged_rows))
            after = spark.read.parquet(staged_rows) if has_rows else None
            rows = self._manifest_rows(
                incoming.drop(_ARRIVAL) if _ARRIVAL in incoming.columns else incoming,
                self.read_buckets(touched_list) if existed else None,
                after,
                deleted_keys,
                run_id,
                table_name or "",
                changed,
            )
            self._append_manifest(rows, manifest_path)
            storage.write_text(spark, marker, run_id)

        present = {int(n.split("=", 1)[1]) for n in storage.list_children(spark, staged_rows) if n.startswith(f"{BUCKET}=")}
        if present:
            if not existed:
                self._save_properties()
            self._write_buckets(spark.read.parquet(staged_rows), self.path, rebalance=False)
        emptied = sorted(set(touched_list) - present)
        for b in emptied:
            storage.delete(spark, f"{self.path}/{BUCKET}={b}")
        storage.write_text(spark, committed, ",".join(str(b) for b in touched_list))
        storage.delete(spark, stage)
        metrics: dict[str, int] = {}
        if observed:
            metrics.update(_observed(read_obs))
            metrics.update(_observed(cur_obs))
        return MergeResult(run_id, touched_list, emptied, metrics)

    @staticmethod
    def _write_buckets(df: DataFrame, path: str, dynamic: bool = True, rebalance: bool = True) -> None:
        """Write rows into their bucket directories.

        The rebalance hint lets adaptive execution pack small buckets into one file
        and split a large bucket over several tasks, instead of every task writing a
        sliver of every bucket. Staged rows lie in such files already and need none.
        """
        writer = (df.hint("rebalance", BUCKET) if rebalance else df).write.mode("overwrite")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(path)

    @staticmethod
    def _append_manifest(rows: DataFrame, manifest_path: str) -> None:
        # Dynamic overwrite of this run's own partition: a retry replaces, never duplicates.
        (
            rows.hint("rebalance", "table_name", "change_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "change_date", "run_id")
            .parquet(manifest_path)
        )

    def _manifest_rows(
        self,
        incoming: DataFrame,
        before: DataFrame | None,
        after: DataFrame | None,
        deleted_keys: DataFrame | None,
        run_id: str,
        table_name: str,
        changed_at: Column,
    ) -> DataFrame:
        """One row per incoming (or explicitly deleted) key: INSERT, UPDATE or DELETE."""
        keys = self.keys
        incoming_keys = incoming.select(*keys)
        if deleted_keys is not None:
            incoming_keys = incoming_keys.unionByName(deleted_keys.select(*keys))
        incoming_keys = incoming_keys.distinct()
        if after is None:
            after = incoming.limit(0)
        flag = F.col("is_deleted") if "is_deleted" in after.columns else F.lit(None).cast("long")
        now = after.select(*keys, flag.alias("__deleted"), F.lit(True).alias("__present"))
        ops = incoming_keys.join(now, key_condition(incoming_keys, now, keys, null_safe=True), "left").select(
            *[incoming_keys[k] for k in keys], "__deleted", "__present"
        )
        if before is not None:
            prior = before.select(*keys).withColumn("__prior", F.lit(True))
            ops = ops.join(prior, key_condition(ops, prior, keys, null_safe=True), "left").select(
                *[ops[k] for k in keys], "__deleted", "__present", "__prior"
            )
        else:
            ops = ops.withColumn("__prior", F.lit(None).cast("boolean"))
        operation = (
            F.when(F.col("__present").isNull() | F.col("__deleted").eqNullSafe(1), F.lit("DELETE"))
            .when(F.col("__prior").isNull(), F.lit("INSERT"))
            .otherwise(F.lit("UPDATE"))
        )
        return ops.select(
            *keys,
            operation.alias("operation"),
            F.lit(table_name).alias("table_name"),
            F.lit(run_id).alias("run_id"),
            changed_at.alias("changed_at"),
        ).withColumn("change_date", F.to_date("changed_at"))
