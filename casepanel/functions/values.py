"""Value typing and numeric helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# A feed date is exactly yyyy-MM-dd.
FEED_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# An integer with optional sign, optionally surrounded by white space.
FEED_INTEGER = r"^\s*[+-]?\d+\s*\z"
# Empty or only white space.
FEED_BLANK = r"^\s*\z"
# Leading decimal number: sign, digits, point, exponent (the longest such prefix wins).
LEADING_DECIMAL = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
# A text that is wholly a decimal number.
WHOLE_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def checked_int(value: Column, name: str) -> Column:
    """``value`` as a 32-bit int; a value outside that range raises an error naming the column."""
    return F.when(
        value.isNull() | value.between(INT_MIN, INT_MAX), value.cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} outside the 32-bit range: "), value.cast("string")))
    )


def row_id(*cols: str | Column) -> Column:
    """32-bit Murmur3 row hash (seed 42) of the columns, the document id of a panel row."""
    return F.hash(*cols)


def feed_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` feed date; null when empty or not a real day."""
    return F.when(
        text.rlike(FEED_DATE) & (F.substring(text, 1, 4) != "0000"), F.try_to_date(text, "yyyy-MM-dd")
    )


def feed_integer(text: Column) -> Column:
    """A feed count: blank gives 0, an integer gives its value, anything else null."""
    return (
        F.when(text.rlike(FEED_BLANK), F.lit(0).cast("bigint"))
        .when(text.rlike(FEED_INTEGER), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))
    )


def leading_decimal(text: Column) -> Column:
    """The longest leading decimal number of a text as double, 0 when there is none."""
    head = F.regexp_extract(text, LEADING_DECIMAL, 1)
    return F.when(head == "", F.lit(0.0)).otherwise(head.try_cast("double"))
