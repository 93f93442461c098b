"""Date expressions: report dates from file names, file-name parts and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report file is named after its date: two-digit month, day, four-digit year.
REPORT_FILE_NAME = r"^\d{2}-\d{2}-\d{4}\.csv\z"


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """The file name without its final extension (a name without a dot is its own stem)."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*\z", 1)).otherwise(name)


def report_date_from_path(path: Column) -> Column:
    """Report date stated by a file named ``MM-dd-yyyy.csv``; null for any other name or no such day."""
    name = file_name(path)

    def digits(pos: int, length: int) -> Column:
        return F.substring(name, pos, length).try_cast("int")

    # Built from the digits rather than parsed with a pattern: much cheaper per line, and
    # try_make_timestamp_ntz gives null for a day that does not exist.
    day = F.try_make_timestamp_ntz(digits(7, 4), digits(1, 2), digits(4, 2), F.lit(0), F.lit(0), F.lit(0))
    # Year 0 names no calendar date (and cannot be represented outside the JVM).
    return F.when(name.rlike(REPORT_FILE_NAME) & (digits(7, 4) >= 1), day.cast("date"))


def week_start(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    """The first day of ``day``'s month."""
    return F.trunc(day, "month")
