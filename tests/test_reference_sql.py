"""Spark jobs against their reference SQL, run by DuckDB over the same sample tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from carestar.jobs import analyses, cleaning, health, loading, reports

# Jobs registered under a second name, and jobs whose function name differs.
ALIASES = {
    "load_survey": "load_survey_exports", "load_activity": "load_activity_exports",
    "load_timesheet": "load_timesheet_exports", "load_all": "load_all_feeds",
    "resolve_profiles": "resolve_profiles_job", "enrich_profiles": "enrich_profiles_job",
    "resolve_organizations": "resolve_organizations_job",
}
JOBS = {
    **{name: getattr(cleaning, name) for name in cleaning.REFERENCE_SQL},
    **{name: getattr(loading, name) for name in loading.REFERENCE_SQL if name not in ALIASES},
    **{name: getattr(analyses, name) for name in analyses.REFERENCE_SQL},
    **{name: getattr(reports, name) for name in reports.REFERENCE_SQL},
    **{name: getattr(health, name) for name in health.REFERENCE_SQL},
}
JOBS["resolve_profiles"] = loading.resolve_profiles_job
JOBS["enrich_profiles"] = loading.enrich_profiles_job
JOBS["resolve_organizations"] = loading.resolve_organizations_job
SQL = {**cleaning.REFERENCE_SQL, **loading.REFERENCE_SQL, **analyses.REFERENCE_SQL, **reports.REFERENCE_SQL, **health.REFERENCE_SQL}


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, repr(v)) for v in r))


def run_reference(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, sample_root):
    folder = os.path.join(sample_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    df = JOBS[name](spark, data_dir)
    columns, expected = run_reference(data_dir, SQL[name])
    assert df.columns == columns
    assert _sorted(df.collect()) == _sorted(expected)
