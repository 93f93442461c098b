"""Every job with SQL returns what its DuckDB SQL states, on the small tables."""

from __future__ import annotations

import pytest

from casepanel.plans import feed, publishing, reports
from casepanel.plans.sql import all_job_sql
from oracle import compare

JOBS = {}
for module in (reports, feed, publishing):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

SQL = all_job_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, small_tables, name):
    assert name in JOBS, f"no job named {name}"
    problems = compare(JOBS[name](spark, small_tables), SQL[name], small_tables)
    assert not problems, problems


@pytest.mark.parametrize("name", ["daily_deltas", "quarantine_rejected_lines", "report_file_inventory", "dashboard_table"])
def test_job_matches_sql_on_odd_tables(spark, data_dir, name):
    root = data_dir / "odd"
    if not root.exists():
        pytest.skip("no odd tables")
    problems = compare(JOBS[name](spark, str(root)), SQL[name], str(root))
    assert not problems, problems
