"""Parsing of the ``last_update`` text, which report files write in three shapes.

- ``M/d/yy H:m`` (one or two digits each, two-digit years are 20yy)
- ``M/d/yyyy H:m``
- ISO ``yyyy-MM-ddTHH:mm[:ss[.fff]]`` with an optional ``Z`` or offset, which is dropped

Results are wall-clock ``timestamp_ntz`` values taken as UTC, built with ``try_*`` functions
so that an out-of-range field or a day that does not exist gives null instead of failing,
and independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SHORT_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{1,2})\z"
US_LONG_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
ISO_LOCAL = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"


def _us_timestamp(text: Column, pattern: str, century: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    return F.try_make_timestamp_ntz(
        part(3) + F.lit(century), part(1), part(2), part(4), part(5), F.lit(0)
    )


def parse_last_update(text: Column, as_of: dt.datetime | Column | None = None) -> Column:
    """Struct ``(ts timestamp_ntz, ok boolean)`` for a ``last_update`` text.

    Null text gives ``as_of`` (the current time when not given) with ok true; text that
    matches no shape, or names an impossible time, gives null with ok false.
    """
    if as_of is None:
        stand_in = F.current_timestamp().cast("timestamp_ntz")
    elif isinstance(as_of, Column):
        stand_in = as_of.cast("timestamp_ntz")
    else:
        stand_in = F.lit(as_of).cast("timestamp_ntz")
    iso_part = F.regexp_extract(text, ISO_LOCAL, 1)
    ts = (
        F.when(text.isNull(), stand_in)
        .when(text.rlike(US_SHORT_YEAR), _us_timestamp(text, US_SHORT_YEAR, 2000))
        .when(text.rlike(US_LONG_YEAR), _us_timestamp(text, US_LONG_YEAR, 0))
        .when(text.rlike(ISO_LOCAL), iso_part.try_cast("timestamp_ntz"))
    )
    return F.struct(ts.alias("ts"), (text.isNull() | ts.isNotNull()).alias("ok"))
