"""Column expressions: cleansing, time parsing, bucketing and the shop's derived measures.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python on the row path.
"""

from emporium.functions.buckets import bucket_of
from emporium.functions.text import clean_strings, title_case, trim_spaces
from emporium.functions.time import ntz_literal, parse_date_or_datetime, parse_datetime, parse_event_time

__all__ = [
    "bucket_of",
    "clean_strings",
    "title_case",
    "trim_spaces",
    "ntz_literal",
    "parse_date_or_datetime",
    "parse_datetime",
    "parse_event_time",
]
