"""Landed export files: CSV ingestion, content digests against a ledger, schema drift.

All files of a landing are read in one Spark job (the file name comes from the
``_metadata`` column), so a thousand files cost one scan, not a thousand jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# Declared column types of the CSV exports.
STOCK_LEVELS_SCHEMA = StructType(
    [
        StructField("inventory_id", StringType()),
        StructField("warehouse_id", StringType()),
        StructField("warehouse_city", StringType()),
        StructField("warehouse_state", StringType()),
        StructField("product_id", StringType()),
        StructField("available_stock", LongType()),
        StructField("reserved_stock", LongType()),
        StructField("safety_stock", LongType()),
        StructField("reorder_level", LongType()),
        StructField("inventory_status", StringType()),
        StructField("last_updated", StringType()),
    ]
)

SHIPMENTS_SCHEMA = StructType(
    [
        StructField("shipment_id", StringType()),
        StructField("tracking_number", StringType()),
        StructField("order_id", StringType()),
        StructField("order_item_id", LongType()),
        StructField("product_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("warehouse_id", StringType()),
        StructField("warehouse_city", StringType()),
        StructField("warehouse_state", StringType()),
        StructField("carrier_name", StringType()),
        StructField("shipping_cost", DoubleType()),
        StructField("shipment_status", StringType()),
        StructField("shipped_timestamp", StringType()),
        StructField("delivered_timestamp", StringType()),
    ]
)

# CSV options that keep text exactly as written: no whitespace trimming, and NULL as an
# empty field. Files spell an empty string as "", which is read back as empty.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "escape": '"',
}
#: What a quoted empty field reads as before it becomes an empty string: "" itself would count as NULL.
EMPTY_MARK = "\0"
CSV_READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY_MARK}
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"emptyValue": '""'}


def read_csv_files(spark: SparkSession, pattern: str | list[str], schema: StructType) -> DataFrame:
    """Every CSV file matching ``pattern`` with the declared types, plus ``source_file``.

    Malformed rows do not stop the read: they land in ``_corrupt_record`` so the
    file they came from can be reported as failed.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    reader = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(pattern)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    df = df.withColumns({c: F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)) for c in texts})
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def ingest_csv(
    spark: SparkSession,
    pattern: str | list[str],
    schema: StructType,
    out_root: str,
    fail_on_error: bool = True,
) -> DataFrame:
    """Convert CSV files to one columnar dataset per file name; returns a status per file.

    Good rows of every file are written (partitioned by dataset name), so one bad
    file does not stop the others; afterwards a failed file fails the job.
    """
    # The parse is staged once as Parquet: later queries may then use the corrupt-record
    # column on its own, and the CSV text is parsed a single time.
    staged = f"{out_root.rstrip('/')}/_staging/parsed"
    read_csv_files(spark, pattern, schema).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    good = rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    dataset = F.regexp_replace(F.col("source_file"), r"\.csv$", "")
    good.withColumn("dataset", dataset).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dataset"
    ).parquet(out_root)
    status = rows.groupBy("source_file").agg(
        F.count_if(F.col(CORRUPT).isNull()).alias("rows"), F.count_if(F.col(CORRUPT).isNotNull()).alias("bad_rows")
    ).withColumn("status", F.when(F.col("bad_rows") == 0, F.lit("OK")).otherwise(F.lit("FAILED")))
    failed = [r["source_file"] for r in status.where(F.col("status") == "FAILED").select("source_file").collect()]
    if failed and fail_on_error:
        raise ValueError(f"{len(failed)} file(s) had malformed rows: {', '.join(sorted(failed))}")
    return status


def file_digests(spark: SparkSession, pattern: str) -> DataFrame:
    """SHA-256 of each file's bytes, with its name. ``binaryFile`` reads a file as one value,
    so this suits files below 2 GB."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), F.sha2("content", 256).alias("sha256")
    )


def changed_files(digests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files to ingest: name absent from the ledger ('new') or digest differs ('changed')."""
    led = ledger.select("file_name", F.col("sha256").alias("known"))
    j = digests.join(led, "file_name", "left")
    reason = F.when(F.col("known").isNull(), F.lit("new")).when(F.col("known") != F.col("sha256"), F.lit("changed"))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("file_name", "sha256", "reason")


def advance_ledger(ledger: DataFrame, ingested: DataFrame) -> DataFrame:
    """The ledger after a successful ingest: ingested files replace their old entries."""
    kept = ledger.join(ingested.select("file_name"), "file_name", "left_anti")
    return kept.select("file_name", "sha256").unionByName(ingested.select("file_name", "sha256"))


def ingest_changed(
    spark: SparkSession, folders: Mapping[str, StructType], ledger: DataFrame, out_root: str
) -> tuple[DataFrame, DataFrame]:
    """Ingests the new and changed CSV files of each folder, whose files have the given columns.

    Returns those files with the reason, and the ledger with them. A file that fails raises, so
    that the caller keeps the old ledger and all of them are taken up again next time.
    """
    todo = []
    for folder, schema in folders.items():
        # One row per changed file.
        found = changed_files(file_digests(spark, f"{folder}/*.csv"), ledger).collect()
        if found:
            ingest_csv(spark, [f"{folder}/{r['file_name']}" for r in found], schema, f"{out_root}/{folder.rstrip('/').rsplit('/', 1)[-1]}")
        todo.extend(found)
    ingested = spark.createDataFrame(todo, "file_name string, sha256 string, reason string")
    return ingested, advance_ledger(ledger, ingested)


def schema_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type) of each table, read from its schema (no data scanned)."""
    rows = [(name, f.name, f.dataType.simpleString()) for name, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def schema_drift(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Added, removed and retyped columns against a saved snapshot (names compare exactly)."""
    s = saved.select("table_name", "column_name", F.col("data_type").alias("old_type"))
    c = current.select("table_name", "column_name", F.col("data_type").alias("new_type"))
    j = s.join(c, ["table_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "table_name", "column_name", "change", "old_type", "new_type"
    )
