"""Text cleansing: space trimming and case rules applied by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 from both ends; tabs and no-break spaces stay, NULL stays NULL."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Each space-separated word gets an upper-case first character, the rest lower case."""
    return F.initcap(c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(
    df: DataFrame,
    title: Iterable[str] = (),
    upper: Iterable[str] = (),
    defaults: Mapping[str, object] | None = None,
    trim: bool = True,
) -> DataFrame:
    """Trim every top-level string column, then apply case rules and NULL defaults.

    One ``withColumns`` projection, so the whole cleanse is a single codegen stage.
    Rules naming a column the frame lacks are skipped.
    """
    present = set(df.columns)
    exprs: dict[str, Column] = {}
    if trim:
        for name in string_columns(df):
            exprs[name] = trim_spaces(F.col(name))
    for name in title:
        if name in present:
            exprs[name] = title_case(exprs.get(name, F.col(name)))
    for name in upper:
        if name in present:
            exprs[name] = F.upper(exprs.get(name, F.col(name)))
    for name, value in (defaults or {}).items():
        if name in present:
            exprs[name] = F.coalesce(exprs.get(name, F.col(name)), F.lit(value))
    return df.withColumns(exprs) if exprs else df
