"""Location rules stated in plain Python, checked against the Spark expressions on
generated labels full of separators, padding and control characters."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from casepanel.functions.aliases import COUNTRY_ALIASES, NOT_AVAILABLE, STATE_ALIASES
from casepanel.functions.places import with_location


def split_dropping_trailing_empties(text: str, sep: str = ", ") -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_controls(text: str) -> str:
    start, end = 0, len(text)
    while start < end and text[start] <= " ":
        start += 1
    while end > start and text[end - 1] <= " ":
        end -= 1
    return text[start:end]


def resolve(ps, cr):
    na = NOT_AVAILABLE
    if ps is None and cr is None:
        return (na, na, na, None)
    if ps is None and cr == "UK":
        return ("UK", "United Kingdom", na, None)
    if ps is None:
        c = COUNTRY_ALIASES.get(cr, cr)
        return (c, c, na, None)
    if cr is None:
        return (None, None, None, "no_country")
    country = COUNTRY_ALIASES.get(cr, cr)
    if "," in ps:
        parts = split_dropping_trailing_empties(ps)
        if len(parts) < 2:
            return (None, None, None, "bad_locality")
        county = trim_controls(parts[0].replace("County", ""))
        return (STATE_ALIASES.get(parts[1], parts[1]), country, county, None)
    return (STATE_ALIASES.get(ps, ps), country, na, None)


PIECES = st.sampled_from(
    [",", ", ", " ", "\t", "\n", "County", "WA", "TX", "DC", "King", "A", "Ü", "東京",
     "From Diamond Princess", " (From Diamond Princess)", "Unassigned Location", ""]
)
LABELS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))
COUNTRIES = st.one_of(st.none(), st.sampled_from(["US", "UK", "us", "China", "Korea, South", "Viet Nam", "", " US"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(LABELS, COUNTRIES), min_size=50, max_size=300))
def test_rules_match_plain_statement(spark, pairs):
    df = spark.createDataFrame(pairs, "province_state string, country_region string")
    got = with_location(df).select("province_state", "country_region", "state", "country", "county", "reason")
    for r in got.collect():
        assert (r.state, r.country, r.county, r.reason) == resolve(r.province_state, r.country_region), (
            r.province_state,
            r.country_region,
        )
