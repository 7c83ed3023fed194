"""Clock values as local timestamps, the same in every session time zone.

All clocks in the package are local date-times without a zone
(``timestamp_ntz``). A Python ``datetime`` literal would pass through a
zone-aware timestamp and shift by the difference between the Python process
zone and the session zone, so literals are built from their text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_timestamp(value: dt.datetime | dt.date | Column) -> Column:
    """``value`` as a ``timestamp_ntz`` column; a date means its midnight, a column passes through."""
    if isinstance(value, Column):
        return value
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, two local timestamps, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", start, end)
