"""Streaming merges: landed files picked up as they arrive and merged into keyed tables.

The file source remembers in its checkpoint which files it has processed, so a
restart never reads a file twice. Each micro-batch is merged with the same keyed
merge as the batch jobs; its run id is derived from the query's checkpoint and the
batch id, so a batch redelivered after a failure reuses its run id and the staged
work of its first attempt, leaving the table as one clean run would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emporium.operators.keyed_table import KeyedTable
from emporium.plans import silver
from emporium.plans.publish import load_silver, utc_now
from emporium.plans.specs import TableSpec
from emporium.sources.api_pages import PAGE_SCHEMA


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    """A run id that is the same every time this batch of this stream is (re)delivered."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id:010d}"


def _start(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    merge: Callable[[DataFrame, str], None],
    max_files_per_trigger: int,
) -> StreamingQuery:
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_run_id(checkpoint, batch_id))

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_silver_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    spec: TableSpec,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int = 8,
) -> None:
    """Merge every extract file that has arrived into the Silver table ``spec.name``; returns when done."""

    def merge(batch: DataFrame, run_id: str) -> None:
        load_silver(spark, batch, spec, location, run_id)

    _start(spark, landing, schema, checkpoint, merge, max_files_per_trigger).awaitTermination()


def run_vendor_status_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 8,
) -> KeyedTable:
    """Merge every landed page file that has arrived into the current carrier status table."""
    table = KeyedTable(spark, table_path, ["tracking_number"], ["last_updated"], ("fetched_at", "page_file"))

    def merge(batch: DataFrame, run_id: str) -> None:
        table.merge(silver.vendor_status_entries(batch), run_id=run_id, processed_at=utc_now())

    _start(spark, landing, PAGE_SCHEMA, checkpoint, merge, max_files_per_trigger).awaitTermination()
    return table
