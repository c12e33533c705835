"""Keyed deduplication: newest version per key, one row per key, schema-evolving unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def _orderable(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in exclude and not isinstance(f.dataType, MapType)]


def newest_first(*cols: str | Column) -> list[Column]:
    """Descending order with NULLs last, for version columns."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    total_order: bool = True,
) -> DataFrame:
    """Keep the first row per key under ``order`` (for example newest version, NULLs last).

    With ``total_order`` the remaining columns break ties, so the survivor is the
    same on every run (exact copies are interchangeable anyway). The filter on
    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle,
    so a key with very many versions is cut to one row per input partition before
    it moves: a hot key never lands whole on one task.
    """
    ties = [F.col(c).asc_nulls_first() for c in _orderable(df, keys)] if total_order else []
    w = Window.partitionBy(*keys).orderBy(*order, *ties)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, for data without a version column.

    ``dropDuplicates`` is a hash aggregate with partial aggregation, so repeated
    keys collapse on the map side before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def union_evolving(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name; a column missing on one side reads NULL there."""
    return left.unionByName(right, allowMissingColumns=True)
