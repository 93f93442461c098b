"""Place-label resolution rules, one row per rule branch, plus awkward labels."""

from __future__ import annotations

import pytest

from casepanel.functions.places import with_location

NA = "None Available"

# Label pairs made up for the test, one per rule branch plus awkward spellings.
CASES = [
    # province_state, country_region, state, country, county, reason
    (None, None, NA, NA, NA, None),
    ("King County, WA", "US", "Washington", "United States", "King", None),
    ("Toronto, ON", "Canada", "ON", "Canada", "Toronto", None),
    ("Washington, D.C.", "US", "D.C.", "United States", "Washington", None),
    ("Perth, WA", "Australia", "Washington", "Australia", "Perth", None),
    ("Omaha, NE (From Diamond Princess)", "US", "NE (From Diamond Princess)", "United States", "Omaha", None),
    ("A, TX, B", "US", "Texas", "United States", "A", None),
    ("From Diamond Princess", "Australia", "Diamond Princess", "Australia", NA, None),
    ("Unassigned Location (From Diamond Princess)", "US", "Diamond Princess", "United States", NA, None),
    ("Hubei", "Mainland China", "Hubei", "China", NA, None),
    (None, "UK", "UK", "United Kingdom", NA, None),
    (None, "United Kingdom", "United Kingdom", "United Kingdom", NA, None),
    (None, "Viet Nam", "Vietnam", "Vietnam", NA, None),
    (None, "Korea, South", "South Korea", "South Korea", NA, None),
    (None, "us", "us", "us", NA, None),
    ("Hubei", None, None, None, None, "no_country"),
    ("Austin,TX", "US", None, None, None, "bad_locality"),
    ("Austin, ", "US", None, None, None, "bad_locality"),
    (", ", "US", None, None, None, "bad_locality"),
    ("X, , ", "US", None, None, None, "bad_locality"),
    ("A, , B", "US", "", "United States", "A", None),
    (" WA", "US", " WA", "United States", NA, None),
    ("Harris County , TX", "US", "Texas", "United States", "Harris", None),
    ("\tCounty Cork County\t, WA", "US", "Washington", "United States", "Cork", None),
    ("Kern County, CA", None, None, None, None, "no_country"),
]


@pytest.fixture(scope="module")
def resolved(spark):
    df = spark.createDataFrame(
        [(p, c) for p, c, *_ in CASES], "province_state string, country_region string"
    )
    rows = with_location(df).collect()
    return {(r.province_state, r.country_region): r for r in rows}


@pytest.mark.parametrize("ps,cr,state,country,county,reason", CASES)
def test_rule(resolved, ps, cr, state, country, county, reason):
    r = resolved[(ps, cr)]
    assert (r.state, r.country, r.county, r.reason) == (state, country, county, reason)


def test_rejected_rows_have_no_location(resolved):
    for r in resolved.values():
        if r.reason is not None:
            assert r.state is None and r.country is None and r.county is None
