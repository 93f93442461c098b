"""Place-label resolution: raw (province_state, country_region) -> (state, country, county).

Everything here is a pure column expression, so resolution runs inside whole-stage code
generation on every line without a join or a Python UDF.

Rules, first match wins (``NA`` is :data:`NOT_AVAILABLE`):

1. both null: NA, NA, NA
2. no state and country ``UK``: state ``UK``, country ``United Kingdom``
3. no state: state and country are the canonical country
4. state but no country: rejected, ``no_country``
5. state contains a comma: split on comma-space; the state alias of the second part is the
   state and the first part (``County`` removed, trimmed) is the county; rejected with
   ``bad_locality`` when there is no second part
6. otherwise: the state alias of the state
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.functions.aliases import NOT_AVAILABLE, normalize_country, normalize_state

# Characters a Java-style trim removes: every code point up to and including the space.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

REASON_NO_COUNTRY = "no_country"
REASON_BAD_LOCALITY = "bad_locality"


def locality_parts(label: Column) -> Column:
    """``label`` split at every ``", "``, with empty parts at the end removed.

    Inner empty parts stay; a label made only of separators gives an empty array.
    """
    stripped = F.regexp_replace(label, r"(, )+\z", "")
    return F.when(label.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, ", ", -1))


def _strip_trailing_separators(label: Column) -> Column:
    return F.when(label.endswith(", "), F.regexp_replace(label, r"(, )+\z", "")).otherwise(label)


def state_token(label: Column) -> Column:
    """The state part of a label: the second comma-space part of a comma label, else the label.

    Null for a comma label without a second part. Uses plain substring search rather than a
    regular-expression split, since it runs on every report line.
    """
    stripped = _strip_trailing_separators(label)
    second = F.substring_index(F.substring_index(stripped, ", ", 2), ", ", -1)
    return F.when(
        label.contains(","), F.when(stripped.contains(", "), second)
    ).otherwise(label)


def county_of(label: Column) -> Column:
    """County or city of a comma label: its first part with every ``County`` removed, trimmed."""
    first = F.substring_index(_strip_trailing_separators(label), ", ", 1)
    return F.trim(F.replace(first, F.lit("County"), F.lit("")), F.lit(_TRIM_CHARS))


def location_rule(province_state: Column, country_region: Column) -> Column:
    """Number (1-6) of the resolution rule that applies to a label pair."""
    ps, cr = province_state, country_region
    return (
        F.when(ps.isNull() & cr.isNull(), 1)
        .when(ps.isNull() & (cr == "UK"), 2)
        .when(ps.isNull(), 3)
        .when(cr.isNull(), 4)
        .when(ps.contains(","), 5)
        .otherwise(6)
    )


def with_location(
    df: DataFrame, province_state: str = "province_state", country_region: str = "country_region"
) -> DataFrame:
    """Add the resolved ``state``, ``country``, ``county``, the ``rule`` that applied and the
    rejection ``reason`` (null unless rejected) for the label columns of ``df``.

    Resolution runs in two projections: the rule number, state token and canonical country
    first, then the outputs from those, so that each intermediate is computed once per row.
    """
    ps, cr = F.col(province_state), F.col(country_region)
    staged = df.withColumns(
        {
            "rule": location_rule(ps, cr),
            "_state_token": state_token(ps),
            "_canonical_country": normalize_country(cr),
        }
    )
    rule, token, canonical = F.col("rule"), F.col("_state_token"), F.col("_canonical_country")
    rejected = (rule == 4) | ((rule == 5) & token.isNull())
    na = F.lit(NOT_AVAILABLE)
    none = F.lit(None).cast("string")
    return staged.withColumns(
        {
            "state": F.when(rule == 1, na)
            .when(rule == 2, F.lit("UK"))
            .when(rule == 3, canonical)
            .when(rejected, none)
            .otherwise(normalize_state(token)),
            "country": F.when(rule == 1, na)
            .when(rule == 2, F.lit("United Kingdom"))
            .when(rejected, none)
            .otherwise(canonical),
            "county": F.when(rejected, none).when(rule == 5, county_of(ps)).otherwise(na),
            "reason": F.when(rule == 4, F.lit(REASON_NO_COUNTRY)).when(
                rejected, F.lit(REASON_BAD_LOCALITY)
            ),
        }
    ).drop("_state_token", "_canonical_country")


def split_uk_label(country_region: Column) -> tuple[Column, Column]:
    """(country, region) of a country label: ``UK`` -> (United Kingdom, UK), else (label, "")."""
    is_uk = country_region == "UK"
    country = F.when(is_uk, F.lit("United Kingdom")).otherwise(country_region)
    region = F.when(is_uk, F.lit("UK")).otherwise(F.lit(""))
    return country, region
