"""Parsing text times into zone-less timestamps.

Values are checked against an exact pattern first and then cast, so a malformed
text (``31/02/2018 10:00``) or an impossible date becomes NULL instead of failing
the job under ANSI mode. Results are ``timestamp_ntz`` like the landed columns,
so nothing depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _cast_ntz(c: Column) -> Column:
    return c.try_cast("timestamp_ntz")


def parse_datetime(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' after trimming spaces; anything else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DATETIME_PATTERN), _cast_ntz(t))


def parse_date_or_datetime(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', or a bare 'yyyy-MM-dd' as midnight; anything else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DATETIME_PATTERN) | t.rlike(DATE_PATTERN), _cast_ntz(t))


def parse_event_time(c: Column) -> Column:
    """ISO 'yyyy-MM-ddTHH:mm:ssZ' or 'yyyy-MM-dd HH:mm:ss', both UTC; anything else NULL."""
    t = F.trim(c)
    iso = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    return F.when(t.rlike(ISO_UTC_PATTERN), _cast_ntz(iso)).when(t.rlike(DATETIME_PATTERN), _cast_ntz(t))


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
