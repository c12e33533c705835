"""Key-set operations: restrict, remove, union and look up rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = c if cond is None else cond & c
    return cond


def semi_join_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is in the key set; duplicate keys in the set do not multiply rows."""
    return rows.join(keys_df.select(*keys), list(keys), "left_semi")


def anti_join_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows whose key is not in the key set. By default a NULL key never matches."""
    k = keys_df.select(*keys)
    if null_safe:
        return rows.join(k, key_condition(rows, k, keys, null_safe=True), "left_anti")
    return rows.join(k, list(keys), "left_anti")


def union_distinct_keys(*frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct union of several key sets (aggregated on the map side before the shuffle)."""
    out = None
    for f in frames:
        k = f.select(*keys)
        out = k if out is None else out.unionByName(k)
    return out.distinct()


def delete_by_keys(rows: DataFrame, deleted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Physically remove the listed keys; NULL keys never match a delete."""
    return anti_join_keys(rows, deleted, keys)
