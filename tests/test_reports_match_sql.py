"""Every report with an SQL statement must return the same rows as DuckDB
running that statement over the same tables, on the regular tables and on a
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ledgerlens.catalog import REPORTS
from ledgerlens.checks import diff_frames, run_sql

WITH_SQL = sorted(name for name, r in REPORTS.items() if r.sql)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    report = REPORTS[name]
    got = report.job(spark, data_dir).toPandas()
    want = run_sql(data_dir, report.sql)
    problem = diff_frames(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
