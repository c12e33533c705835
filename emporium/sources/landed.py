"""Reading landed tables: one Parquet dataset per table name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table as Spark reads it; projections and filters push into the scan."""
    return spark.read.parquet(landed_path(root, name))


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """A whole written table, merging file schemas so added columns read NULL elsewhere."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def file_landings(spark: SparkSession, root: str) -> DataFrame:
    """When each export file had landed completely: with its last piece."""
    return read_landed(spark, root, "file_landings").groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
