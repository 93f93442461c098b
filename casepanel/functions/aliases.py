"""Fixed alias tables for country and state names.

Matching is exact and case-sensitive; a value that is not a key passes through unchanged.
The tables are small, fixed constants, so they are embedded in the plan as map literals
(no join, no broadcast) and Catalyst can constant-fold lookups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a place that was not reported.
NOT_AVAILABLE = "None Available"

# Country spellings seen in report files -> canonical country name (16 aliases).
COUNTRY_ALIASES: dict[str, str] = {
    "Mainland China": "China",
    "Czechia": "Czech Republic",
    "Hong Kong SAR": "Hong Kong",
    "Iran (Islamic Republic of)": "Iran",
    "Republic of Ireland": "Ireland",
    "Macao SAR": "Macau",
    "Republic of Moldova": "Moldova",
    "occupied Palestinian territory": "Palestine",
    "Russian Federation": "Russia",
    "Korea, South": "South Korea",
    "Republic of Korea": "South Korea",
    "Taiwan*": "Taiwan",
    "Taipei and environs": "Taiwan",
    "UK": "United Kingdom",
    "US": "United States",
    "Viet Nam": "Vietnam",
}

# US postal codes of the 50 states (no DC, no territories) -> state name,
# plus the two cruise-ship labels that merge into one series (52 aliases).
STATE_ALIASES: dict[str, str] = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
    "From Diamond Princess": "Diamond Princess",
    "Unassigned Location (From Diamond Princess)": "Diamond Princess",
}


def _map_literal(table: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in table.items() for x in kv])


def lookup(table: dict[str, str], value: Column) -> Column:
    """The table's value for ``value`` if it is a key, else ``value`` unchanged (null stays null).

    The membership test is a hash-set probe, so the map is searched only for aliases.
    """
    return F.when(
        is_alias(table, value), F.try_element_at(_map_literal(table), value)
    ).otherwise(value)


def is_alias(table: dict[str, str], value: Column) -> Column:
    """Whether ``value`` is a key of the table (false for null)."""
    return F.coalesce(value.isin(list(table)), F.lit(False))


def normalize_country(value: Column) -> Column:
    """Canonical country name for a raw country spelling."""
    return lookup(COUNTRY_ALIASES, value)


def normalize_state(token: Column) -> Column:
    """State name for a state token: US postal codes expanded, ship labels merged."""
    return lookup(STATE_ALIASES, token)
