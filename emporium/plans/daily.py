"""The shop's daily run: new extracts, files and carrier pages reach every Gold table.

A run takes what landed on its day; the first one takes everything before. All pending
runs are done in one pass that gives what they would have given one by one: the state of
each key after each run, the Gold rows of each order, date or stock group after every run
that touched it, and from these a change feed, row counts and quality reports per run.
The number of Spark jobs doesn't depend on the number of pending runs.

Under ``location`` lie the current-state tables, the Gold tables, and for each run its
changed keys (``_changes``), change feeds (``_feed``), reports (``_reports``) and the log of
row counts (``_log``). The watermark is saved last. A pass that failed is taken up again
from the files it had finished, and a pass with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.buckets import bucket_of
from emporium.operators import storage
from emporium.operators.change_feed import apply_feed
from emporium.operators.keyed_table import BUCKET, LANDED
from emporium.operators.keys import key_condition
from emporium.operators.quality import GOLD_BLOCKING, SILVER_BLOCKING, quality_gate, report_rows
from emporium.operators.partitioned_table import replace_groups
from emporium.operators.run_history import (
    NEVER, RUN, STATE, STEP, UNTIL, at_runs, at_steps, change_feed, key_operations, ranked_by_run, steps, touched, versions,
)
from emporium.plans import gold, silver
from emporium.plans.checks import gold_tables_names
from emporium.plans.pipeline import load_api_tables
from emporium.plans.publish import GOLD_TARGETS, load_silver, utc_now
from emporium.plans.rules import run_gold_suite, run_silver_suite
from emporium.plans.specs import API_SOURCE, DATABASE_TABLES, FILE_TABLES, SPECS, TableSpec
from emporium.session import new_location, side_by_side
from emporium.sources.landed import file_landings, read_landed, read_table

WATERMARK = "_state/daily_watermark.json"
PASS = "pass_id"
#: The shop's first run takes everything up to this day.
FIRST_RUN = _dt.date(2018, 8, 31)
#: As first run's day, it leaves every landing day a run of its own.
EARLIEST = _dt.date(1970, 1, 1)


@dataclass(frozen=True)
class CurrentTable:
    """How a current-state table is derived: its key, its columns, and which of two rows is newer."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    newest: tuple[str, ...]
    landing: tuple[str, ...]

    def order(self) -> list[Column]:
        """Newest first. Rows without a version differ in spelling only, and the smallest comes first."""
        if self.newest:
            return [F.col(c).desc_nulls_last() for c in self.newest]
        return [F.col(c).asc_nulls_last() for c in self.columns if c not in self.keys]


PAGE = ("fetched_at", "page_file")
#: The twelve current-state tables. Geolocation points reach no Gold table.
CURRENT = {
    s.name: CurrentTable(s.name, s.keys, s.columns, (*s.stored_order, *s.landing_order), s.landing_order)
    for s in SPECS.values()
} | {
    "shipment_vendor_status": CurrentTable(
        "shipment_vendor_status", ("tracking_number",), silver.VENDOR_STATUS_COLUMNS, ("last_updated", *PAGE), PAGE
    ),
    "shipment_tracking_events": CurrentTable("shipment_tracking_events", ("event_id",), silver.TRACKING_EVENT_COLUMNS, PAGE, PAGE),
}


def landed_by_run(spark: SparkSession, root: str, first: _dt.date) -> dict[str, DataFrame]:
    """All landed rows by source, with their run and landing time; rows without one belong to the first run."""
    times = {s.source: "extracted_at" for s in DATABASE_TABLES} | {API_SOURCE: "fetched_at"}
    out = {name: read_landed(spark, root, name).withColumn("_landed_at", F.col(time)) for name, time in times.items()}
    # One row per export file: a few a month.
    files = F.broadcast(file_landings(spark, root).withColumnsRenamed({"landed_at": "_landed_at"}))
    out |= {s.source: read_landed(spark, root, s.source).join(files, "source_file", "left") for s in FILE_TABLES}
    day = F.coalesce(F.greatest(F.to_date("_landed_at"), F.lit(first)), F.lit(first))
    return {name: rows.withColumn(RUN, day) for name, rows in out.items()}


class DailyRuns:
    """One pass over the runs that are pending at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        location: str,
        first: _dt.date,
        last: _dt.date | None = None,
        tables: Sequence[str] = tuple(GOLD_TARGETS),
        current: Sequence[str] = tuple(CURRENT),
        enforce: bool = False,
    ):
        """``tables`` are the Gold tables to maintain, and ``current`` the current-state tables they need."""
        self.spark, self.location, self.tables, self.current, self.enforce = spark, location, tables, current, enforce
        state = storage.read_text(spark, f"{location}/{WATERMARK}")
        self.done = _dt.date.fromisoformat(json.loads(state)["run_day"]) if state else None
        self.landed = landed_by_run(spark, root, first)
        pending = F.lit(True)
        if self.done:
            pending = pending & (F.col(RUN) > F.lit(self.done))
        if last:
            pending = pending & (F.col(RUN) <= F.lit(last))
        sources = {SPECS[name].source if name in SPECS else API_SOURCE for name in current}
        self.landed = {name: self.landed[name].where(pending) for name in sorted(sources)}
        days = functools.reduce(DataFrame.unionByName, [rows.select(RUN, "_landed_at") for rows in self.landed.values()])
        # One row per day.
        found = days.groupBy(RUN).agg(F.max("_landed_at").alias("newest")).orderBy(RUN).collect()
        # A pass is named by its first day, so that a repeated one replaces what it had written.
        self.pass_id = found[0][RUN].isoformat() if found else ""
        begun = storage.read_text(spark, self._work("feeds.done")) if found else None
        if begun:
            # A pass that had begun to change tables is finished as it was, whatever landed since.
            begun = _dt.date.fromisoformat(begun)
            found = [r for r in found if r[RUN] <= begun]
            self.landed = {name: rows.where(F.col(RUN) <= F.lit(begun)) for name, rows in self.landed.items()}
        self.resumed = begun is not None
        self.days = [r[RUN] for r in found]
        self.newest = max((r["newest"] for r in found if r["newest"]), default=None)
        self.states: dict[str, DataFrame] = {}

    def run(self) -> None:
        if not self.days:
            return
        if not self.resumed:
            self._write_changes()
            storage.write_text(self.spark, self._work("feeds.done"), self.days[-1].isoformat())
        self._merge_current_tables()
        side_by_side([functools.partial(self._update_gold, name) for name in self.tables])
        saved = {"run_day": self.days[-1].isoformat(), "watermark": self.newest.isoformat() if self.newest else None}
        storage.write_text(self.spark, f"{self.location}/{WATERMARK}", json.dumps(saved))

    # Files of the pass.

    def _work(self, name: str) -> str:
        return f"{self.location}/_runs/{self.pass_id}/{name}"

    def _kept(self, frame: DataFrame, name: str) -> DataFrame:
        """A frame that several steps need, written once."""
        frame.write.mode("overwrite").parquet(self._work(name))
        return self.spark.read.schema(frame.schema).parquet(self._work(name))

    def _append(self, frame: DataFrame, folder: str, *parts: str) -> None:
        """Adds the runs' rows to a log, where a repeated pass replaces its own.

        A backlog of many days lies in one partition, in order of its days, instead of
        in a folder of tiny files for each.
        """
        parts = (PASS, *parts)
        rows = frame.withColumn(PASS, F.lit(self.pass_id)).hint("rebalance", *parts).sortWithinPartitions(*parts, RUN)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.location}/{folder}")

    # Current-state tables.

    def _cleansed(self, name: str) -> DataFrame:
        table = CURRENT[name]
        if name in SPECS:
            needed = [*table.columns, *[c for c in table.landing if c not in table.columns], RUN]
            return silver.cleanse(self.landed[SPECS[name].source].select(*needed), SPECS[name])
        entries = silver.vendor_status_entries if name == "shipment_vendor_status" else silver.tracking_event_entries
        pages = self.landed[API_SOURCE]
        return entries(pages).join(F.broadcast(pages.select("page_file", RUN)), "page_file").select(*table.columns, *PAGE, RUN)

    def _stored(self, name: str) -> DataFrame | None:
        if not self.done:
            return None
        table = CURRENT[name]
        rows = read_table(self.spark, f"{self.location}/{name}").withColumnsRenamed({LANDED + c: c for c in table.landing})
        return rows.select(*table.columns, *[c for c in table.landing if c not in table.columns], F.lit(self.done).alias(RUN))

    def _history(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Versions of the keys that landed, and of all keys; logs what each run did to the table."""
        table = CURRENT[name]
        rows, stored, rest = self._cleansed(name), self._stored(name), None
        if stored is not None:
            keys = rows.select(*table.keys).distinct()
            same = key_condition(stored, keys, table.keys, null_safe=True)
            rest = stored.join(keys, same, "left_anti").withColumn(UNTIL, F.lit(NEVER))
            rows = stored.join(keys, same, "left_semi").unionByName(rows)
        ranked = self._kept(ranked_by_run(rows, table.keys, table.order()), name)
        log = key_operations(ranked, table.keys)
        if self.done:
            log = log.where(F.col(RUN) > F.lit(self.done))
        self._append(log, f"_changes/{name}")
        changed = versions(ranked, table.keys)
        return changed, changed if rest is None else changed.unionByName(rest)

    def _merge_current_tables(self) -> None:
        def load(spec: TableSpec) -> None:
            rows = self.landed[spec.source].drop(RUN, "_landed_at")
            rows = rows if spec.versioned else rows.drop("source_file")
            load_silver(self.spark, rows, spec, self.location, self.pass_id, manifest=False)

        def load_pages() -> None:
            pages = self.landed[API_SOURCE].drop(RUN, "_landed_at")
            if not pages.isEmpty():
                load_api_tables(self.spark, pages, self.location, self.pass_id, manifest=False)

        loads = [functools.partial(load, SPECS[name]) for name in self.current if name in SPECS]
        side_by_side([load_pages, *loads] if API_SOURCE in self.landed else loads)

    # Gold.

    def _write_changes(self) -> None:
        """Feeds, log and reports of all pending runs, before any table changes."""
        history = dict(zip(self.current, side_by_side([functools.partial(self._history, name) for name in self.current])))
        changed = {name: h[0] for name, h in history.items()}
        full = {name: h[1] for name, h in history.items()}
        log: list[DataFrame] = []

        def publish(name: str, states: DataFrame) -> DataFrame:
            states = self._kept(states, f"gold-{name}")
            keys = GOLD_TARGETS[name].keys
            self._append(change_feed(states, keys, self.done), f"_feed/{name}", "operation")
            self.states[name] = states
            log.append(self._kept(self._counts(name, states), f"counts-{name}"))
            return states

        def of_keys(name: str, table: str, build: Callable) -> None:
            keys = CURRENT[table].keys
            numbered = F.row_number().over(_by_run(keys)).alias(STEP)
            publish(name, build(changed[table].select("*", numbered), by=STATE))

        def rebuilt(group: Sequence[str], by_table: Sequence[str], more: Sequence[DataFrame] = ()) -> list[DataFrame]:
            """What the tables held at each run that touched the group."""
            moves = [*[touched(changed[t], group) for t in by_table], *more]
            at = self._kept(steps(moves, group, self.done), f"steps-{'-'.join(by_table)}")
            return [at_steps(full[t], at, group) for t in by_table]

        def sales() -> None:
            lines = publish("fact_sales", gold.fact_sales(*rebuilt(["order_id"], ["orders", "order_items", "shipment", "reviews"]), by=STATE))
            dates = steps([touched(lines, ["purchase_date"])], ["purchase_date"], self.done)
            publish("fact_sales_daily", gold.fact_sales_daily_at_steps(self._with_stored("fact_sales"), dates))

        def payments() -> None:
            publish("fact_payments", gold.fact_payments(*rebuilt(["order_id"], ["orders", "payments"]), by=STATE))

        def stock() -> None:
            (inventory,) = rebuilt(["warehouse_id", "product_id"], ["inventory"])
            publish("inventory_summary", gold.inventory_summary(inventory, by=STATE))

        def parcels() -> None:
            # A shipment turns late on the day of its estimate, though nothing about it landed.
            days = F.array(*[F.lit(d) for d in self.days])
            due = F.array_min(F.filter(days, lambda d: d >= F.to_date("estimated_delivery"))).alias(RUN)
            turned = full["shipment_vendor_status"].select("tracking_number", due).where(F.col(RUN).isNotNull())
            run_end = F.col(RUN).cast("timestamp_ntz") + F.expr("interval '23:59:59' hour to second")
            parts = rebuilt(["tracking_number"], ["shipment_vendor_status", "shipment_tracking_events"], [turned])
            publish("fact_shipment_delivery", gold.fact_shipment_delivery(*parts, run_end, by=STATE))
            snapshot = at_runs(self._with_stored("fact_shipment_delivery"), self.days)
            snapshot = gold.shipment_delivery_daily(snapshot, run_end, by=[RUN])
            publish("shipment_delivery_daily", snapshot.withColumns({UNTIL: F.lit(NEVER), STEP: F.lit(1)}))

        if not self.tables:
            return
        by_key = [
            ("dim_customer", "customers", gold.dim_customer),
            ("dim_product", "products", gold.dim_product),
            ("dim_seller", "sellers", gold.dim_seller),
            ("dim_inventory", "inventory", gold.dim_inventory),
            ("fact_tracking_event", "shipment_tracking_events", gold.fact_tracking_event),
        ]
        jobs = {"fact_sales": sales, "fact_shipment_delivery": parcels, "fact_payments": payments, "inventory_summary": stock}
        jobs |= {t[0]: functools.partial(of_keys, *t) for t in by_key}
        side_by_side([job for name, job in jobs.items() if name in self.tables])
        self._append(self._log(functools.reduce(DataFrame.unionByName, log)), "_log")
        if set(self.tables) == set(GOLD_TARGETS):
            self._write_reports(full)

    def _write_reports(self, full: dict[str, DataFrame]) -> None:
        """Both quality reports and the stock groups that disagree on a status, for every run.

        They stop nothing, unless rules are enforced: then a failed blocking rule stops the pass
        here, before any table has changed.
        """
        # One row per run.
        runs = self.spark.createDataFrame([(d,) for d in self.days], f"{RUN} date")
        now = utc_now()

        def current(name: str) -> DataFrame:
            return at_runs(full[name], self.days)

        def keep(results: DataFrame, name: str) -> DataFrame:
            return self._kept(results, f"results-{name}")

        def write(results: DataFrame, job: str, blocking: Sequence[str]) -> None:
            report = report_rows(results, "shop", job, now, by=[RUN])
            writer = report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
            writer.partitionBy(RUN).csv(f"{self.location}/_reports/{job}")
            if self.enforce:
                written = self.spark.read.option("header", True).csv(f"{self.location}/_reports/{job}")
                quality_gate(written.where(F.col(RUN).isin(self.days)), blocking)

        def gold_report() -> None:
            tables = {name: at_runs(self._with_stored(name), self.days) for name in gold_tables_names()}
            write(run_gold_suite(self.spark, tables, states=runs, keep=keep), "validate_gold", GOLD_BLOCKING)

        side_by_side([
            lambda: write(run_silver_suite(self.spark, current, runs, keep), "validate_silver", SILVER_BLOCKING),
            gold_report,
            lambda: self._append(gold.status_conflicts(current("inventory"), by=[RUN]), "_reports/stock_status_conflicts"),
        ])

    def _with_stored(self, name: str) -> DataFrame:
        """A Gold table's rebuilt versions, and the stored rows of all keys that no pending run touched."""
        states, keys = self.states[name].drop(STEP), GOLD_TARGETS[name].keys
        if not self.done:
            return states
        stored = read_table(self.spark, f"{self.location}/{name}").withColumns({RUN: F.lit(self.done), UNTIL: F.lit(NEVER)})
        known = states.select(*keys).distinct()
        return states.unionByName(stored.join(known, key_condition(stored, known, keys, null_safe=True), "left_anti").select(*states.columns))

    def _counts(self, name: str, states: DataFrame) -> DataFrame:
        """What each run did to a table: keys by operation, and rows more or fewer."""
        feed = self.feed(name).where(F.col(RUN) >= F.lit(self.days[0]))
        keys = feed.select(RUN, "operation", *GOLD_TARGETS[name].keys).distinct().select(
            RUN, *[(F.col("operation") == o).cast("long").alias(o) for o in ("INSERT", "UPDATE", "DELETE")], F.lit(0).cast("long").alias("rows")
        )
        none = [F.lit(0).cast("long").alias(o) for o in ("INSERT", "UPDATE", "DELETE")]
        came = states.select(RUN, *none, F.lit(1).cast("long").alias("rows"))
        went = states.select(F.col(UNTIL).alias(RUN), *none, F.lit(-1).cast("long").alias("rows"))
        sums = keys.unionByName(came).unionByName(went).where(F.col(RUN).between(F.lit(self.days[0]), F.lit(self.days[-1])))
        return sums.groupBy(RUN).agg(*[F.sum(c).alias(c) for c in ("INSERT", "UPDATE", "DELETE", "rows")]).withColumn("table_name", F.lit(name))

    def _log(self, counts: DataFrame) -> DataFrame:
        """One row per run and Gold table, unchanged ones too, with the rows that the table then had."""
        rows = [(d, t) for d in self.days for t in self.tables]
        every = self.spark.createDataFrame(rows, f"{RUN} date, table_name string")
        log = every.join(counts, [RUN, "table_name"], "left").na.fill(0, ["INSERT", "UPDATE", "DELETE", "rows"])
        running = F.sum("rows").over(_by_run(["table_name"]))
        if self.done:
            before = run_log(self.spark, self.location).where(F.col(RUN) == F.lit(self.done)).select("table_name", F.col("total_rows").alias("_before"))
            log, running = log.join(before, "table_name"), running + F.col("_before")
        return log.select(
            RUN, "table_name", F.col("INSERT").alias("inserted"), F.col("UPDATE").alias("updated"), F.col("DELETE").alias("deleted"),
            running.alias("total_rows"),
        )

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.location, name)

    def _update_gold(self, name: str) -> None:
        """Applies the pass's feed to the stored table, rewriting only partitions it reaches."""
        target, path = GOLD_TARGETS[name], f"{self.location}/{name}"
        feed = self.feed(name).where(F.col(RUN).between(F.lit(self.days[0]), F.lit(self.days[-1])))
        rows = apply_feed(None, feed.withColumnRenamed(RUN, "run_ordinal"), target.keys, F.col("run_ordinal").desc())
        rows = rows.withColumn(BUCKET, bucket_of(*target.keys)) if target.bucketed else rows
        parts = [BUCKET] if target.bucketed else list(target.partition_by)
        if self.done:
            replace_groups(self.spark, path, rows, feed.select(*target.keys), target.keys, parts, self.pass_id)
        else:
            rows.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path)


def _by_run(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(RUN)


def read_feed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A Gold table's change feed over all runs."""
    return read_table(spark, f"{location}/_feed/{name}").drop(PASS)


def run_log(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, f"{location}/_log").select(RUN, "table_name", "inserted", "updated", "deleted", "total_rows")


def run_pending(
    spark: SparkSession, root: str, location: str, first: _dt.date, last: _dt.date | None = None, enforce: bool = False
) -> DataFrame:
    """Does every pending run (up to ``last``, if given) and returns the log of all runs so far.

    ``first`` is the day of the very first run, which takes all that landed up to then. With
    ``enforce`` a failed CRITICAL rule (in Gold also ERROR) stops the pass after its reports
    are written and before any table changes.
    """
    runs = DailyRuns(spark, root, location, first, last, enforce=enforce)
    runs.run()
    if runs.resumed:
        DailyRuns(spark, root, location, first, last, enforce=enforce).run()
    return run_log(spark, location)


def refresh_gold_incremental(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """A first run over everything up to August 2018, then one pass over all later days: what that pass changed."""
    location = location or new_location(spark, "gold-incremental")
    run_pending(spark, root, location, FIRST_RUN, last=FIRST_RUN)
    log = run_pending(spark, root, location, FIRST_RUN).where(F.col(RUN) > F.lit(FIRST_RUN))
    return log.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("inserted", "updated", "deleted")])


def refresh_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart maintained over every day's extracts; it ends equal to a full rebuild.

    Each day recomputes the purchase dates whose lines it added, changed, moved or removed.
    Its feed tells of every date that a day left empty, also if a later one filled it again.
    """
    location = new_location(spark, "refresh-sales")
    current = ("orders", "order_items", "shipment", "reviews")
    DailyRuns(spark, root, location, EARLIEST, tables=("fact_sales", "fact_sales_daily"), current=current).run()
    return read_table(spark, f"{location}/fact_sales_daily").select("purchase_date", "total_orders", "total_items_sold", "total_sales")


def refresh_fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact maintained over every day's extracts, from all current payments of each affected order."""
    location = new_location(spark, "refresh-payments")
    DailyRuns(spark, root, location, EARLIEST, tables=("fact_payments",), current=("orders", "payments")).run()
    return read_table(spark, f"{location}/fact_payments").select(*gold.FACT_PAYMENTS_COLUMNS)


def silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The order table after merging every day's extract, with a log of what each day did to it.

    A late older version never replaces a newer one, so the table equals a full rebuild.
    """
    location = new_location(spark, "upsert-orders")
    DailyRuns(spark, root, location, EARLIEST, tables=(), current=("orders",)).run()
    return read_table(spark, f"{location}/orders").select("order_id", "order_status", "updated_at", "is_deleted")


class ReplicaError(RuntimeError):
    """A replica built from change feeds differs from the table they describe."""


def gold_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replicas of all Gold tables built from their change feeds alone, described column by column.

    Every replica is compared with its table, and a difference stops the job.
    """
    location = new_location(spark, "replay")
    run_pending(spark, root, location, FIRST_RUN)
    profiles = side_by_side([functools.partial(replay_table, spark, location, name) for name in GOLD_TARGETS])
    return functools.reduce(DataFrame.unionByName, profiles)


def replay_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Builds one Gold table's replica, compares it with the table and describes its columns.

    The description is stored, a row per column, so that those of all tables can be put
    together without one query that groups every table at once.
    """
    feed = read_feed(spark, location, name).withColumnRenamed(RUN, "run_ordinal")
    path = f"{location}/_replicas/{name}"
    apply_feed(None, feed, GOLD_TARGETS[name].keys, F.col("run_ordinal").desc()).write.mode("overwrite").parquet(path)
    replica = spark.read.parquet(path)
    if contents(replica) != contents(read_table(spark, f"{location}/{name}").select(*replica.columns)):
        raise ReplicaError(f"{name}: its change feeds don't lead to the stored table")
    profile = column_profile(replica).select(F.lit(name).alias("table_name"), "*")
    profile.write.mode("overwrite").parquet(f"{location}/_profiles/{name}")
    return spark.read.schema(profile.schema).parquet(f"{location}/_profiles/{name}")


def contents(frame: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes: equal for tables with the same rows."""
    row = F.xxhash64(*frame.columns, *[F.col(c).isNull() for c in frame.columns]).cast("decimal(38,0)")
    return tuple(frame.agg(F.count(F.lit(1)), F.sum(row)).first())


def column_profile(frame: DataFrame) -> DataFrame:
    """Per column: rows, filled values, distinct values (not of doubles) and the total of a numeric column.

    Values are counted before they move, so that common ones cost one row each.
    """
    kinds = {f.name: f.dataType.typeName() for f in frame.schema.fields}
    numeric = ("integer", "long", "double")

    def entry(c: str) -> Column:
        value = F.lit(None).cast("string") if kinds[c] == "double" else F.col(c).cast("string")
        number = F.col(c).cast("double") if kinds[c] in numeric else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column_name"), value.alias("value"), F.col(c).isNotNull().cast("long").alias("filled"), number.alias("number"))

    values = frame.select(F.explode(F.array(*[entry(c) for c in frame.columns])).alias("v")).select("v.*")
    values = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("filled").alias("filled"), F.sum("number").alias("total"))
    sums = values.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"), F.sum("filled").alias("filled"), F.count("value").alias("distinct_values"), F.sum("total").alias("total")
    )
    # An empty table has its columns all the same.
    names = frame.sparkSession.createDataFrame([(c, kinds[c] == "double") for c in frame.columns], "column_name string, is_double boolean")
    return names.join(sums, "column_name", "left").na.fill(0, ["total_rows", "filled", "distinct_values"]).select(
        "column_name", "total_rows", "filled", F.when(~F.col("is_double"), F.col("distinct_values")).alias("distinct_values"), "total"
    )


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """All runs from the end of August 2018 on: keys inserted, updated and deleted per run and Gold table."""
    return run_pending(spark, root, new_location(spark, "daily"), FIRST_RUN)
