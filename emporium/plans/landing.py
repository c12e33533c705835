"""Landing the shop's database tables: full load on first sight, then past each watermark."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.specs import DATABASE_SOURCES, INCREMENTAL_COLUMNS
from emporium.session import new_location
from emporium.sources.extracts import land_tables, load_watermarks
from emporium.sources.landed import read_landed


def land_database_extracts(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Run the extract job ``runs`` times against the seven source tables.

    The sources here are the tables under ``root``; against a live database the
    same job takes ``emporium.sources.extracts.jdbc_table`` frames. The first run
    lands everything, later runs land only rows past each table's stored cursor,
    and a run with nothing new lands no file. Returns rows landed per table and run.
    """
    location = new_location(spark, "land-extracts")
    landing, state = f"{location}/bronze", f"{location}/_state/source_watermarks.json"
    sources = {t: read_landed(spark, root, t) for t in DATABASE_SOURCES}
    reports = []
    for run in range(1, runs + 1):
        landed = land_tables(spark, sources, INCREMENTAL_COLUMNS, landing, state)
        marks = load_watermarks(spark, state)
        for table, path in landed.items():
            rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")) if path else spark.range(1).select(
                F.lit(0).cast("long").alias("rows")
            )
            reports.append(
                rows.select(
                    F.lit(table).alias("table_name"),
                    F.lit(run).alias("run"),
                    "rows",
                    F.lit(marks.get(table).isoformat() if marks.get(table) else None).alias("watermark"),
                )
            )
    return functools.reduce(DataFrame.unionByName, reports)
