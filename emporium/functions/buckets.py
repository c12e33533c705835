"""Hash buckets: a stable bucket id per key, equal across tables and runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def bucket_of(*cols: str | Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Murmur3 hash of the key columns, each cast to text, reduced to 0..buckets-1.

    Casting to text first makes an id typed ``string`` in one table and ``long`` in
    another land in the same bucket. ``pmod`` keeps the result non-negative without
    ``abs``, which would overflow on the smallest integer under ANSI mode.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.pmod(F.hash(*parts), F.lit(buckets)).cast("int")
