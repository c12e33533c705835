"""Database extracts: full and incremental reads, landing files and source watermarks.

A source table is any DataFrame: ``jdbc_table`` reads one over JDBC in parallel
ranges, and the same functions work on tables already landed as Parquet. The
watermark filter is a plain ``where``, so Spark pushes it into the JDBC query or
the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import ntz_literal
from emporium.operators import storage


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A whole database table; with a numeric partition column it is read in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def extract_since(
    table: DataFrame, column: str, watermark: _dt.datetime | None, lookback: _dt.timedelta | None = None
) -> DataFrame:
    """Rows strictly past the watermark; without one (first sight) every row.

    NULL in the incremental column never qualifies once a watermark exists. A
    ``lookback`` re-reads a window before the cursor, for sources whose rows can
    commit late; the keyed merge makes the re-read rows harmless.
    """
    if watermark is None:
        return table
    start = watermark - lookback if lookback else watermark
    return table.where(F.col(column) > ntz_literal(start))


# Spark type for each source column type, by family.
SOURCE_TYPES = {
    "bigint": "bigint", "int": "bigint", "smallint": "bigint", "tinyint": "bigint",
    "float": "double", "double": "double",
    "decimal": "decimal(12,2)",
    "varchar": "string", "char": "string", "text": "string",
    "datetime": "timestamp_ntz", "timestamp": "timestamp_ntz", "date": "timestamp_ntz",
}


def conform_types(df: DataFrame, source_types: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns to the Spark type of their source type, in one projection.

    Columns the frame lacks and unknown source types are skipped. A value that
    does not convert becomes NULL instead of failing the load; the second frame
    counts those values per column (one aggregate), so they can be reported.
    """
    targets = {
        c: SOURCE_TYPES[t.lower()]
        for c, t in source_types.items()
        if c in df.columns and t.lower() in SOURCE_TYPES
    }
    cast = df.withColumns({c: F.col(c).try_cast(t) for c, t in targets.items()})
    failed = df.select(
        *[(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c) for c, t in targets.items()]
    ).agg(*[F.count_if(c).alias(c) for c in targets])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target_type"), F.col(c).alias("failed")) for c, t in targets.items()]
    report = failed.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
    return cast, report


def land_extract(rows: DataFrame, landing_root: str, table: str, landed_at: _dt.datetime | None = None) -> str | None:
    """Write an extract as a new time-stamped landing folder; an empty extract lands nothing."""
    if rows.limit(1).count() == 0:
        return None
    stamp = (landed_at or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    path = f"{landing_root.rstrip('/')}/{table}/extract={stamp}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def source_watermarks(tables: Mapping[str, DataFrame], columns: Mapping[str, str]) -> DataFrame:
    """Per table, the greatest value of its incremental column (NULLs ignored)."""
    parts = [
        df.agg(F.max(columns[name]).alias("watermark")).select(F.lit(name).alias("table_name"), "watermark")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_watermarks(spark: SparkSession, path: str) -> dict[str, _dt.datetime | None]:
    text = storage.read_text(spark, path)
    if not text:
        return {}
    raw = json.loads(text)
    return {k: (_dt.datetime.fromisoformat(v) if v else None) for k, v in raw.items()}


def save_watermarks(spark: SparkSession, path: str, marks: Mapping[str, _dt.datetime | None]) -> None:
    """Store the cursors (a handful of values) once the landing writes succeeded."""
    storage.write_text(spark, path, json.dumps({k: (v.isoformat() if v else None) for k, v in marks.items()}))


def land_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    columns: Mapping[str, str],
    landing_root: str,
    state_path: str,
    landed_at: _dt.datetime | None = None,
) -> dict[str, str | None]:
    """Land every source: a full load on first sight, then rows past its watermark.

    Each table's cursor moves to the greatest value actually landed, and the
    cursors are saved only after all landing writes succeeded, so a failure
    re-extracts instead of skipping rows.
    """
    marks = load_watermarks(spark, state_path)
    landed: dict[str, str | None] = {}
    new_marks = dict(marks)
    for name, table in sources.items():
        rows = extract_since(table, columns[name], marks.get(name))
        path = land_extract(rows, landing_root, name, landed_at)
        landed[name] = path
        if path is not None:
            top = spark.read.parquet(path).agg(F.max(columns[name])).first()[0]
            if top is not None:
                new_marks[name] = top
    save_watermarks(spark, state_path, new_marks)
    return landed
