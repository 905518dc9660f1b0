"""Every job that has reference SQL agrees with it on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests import compare
from thermoline.plans import analytics_queries, fetch_queries, reference_sql, table_queries


def _jobs():
    out = []
    for name in dir(reference_sql):
        sql = getattr(reference_sql, name)
        if not name.isupper() or not isinstance(sql, str) or not sql.lstrip().upper().startswith(("SELECT", "WITH")):
            continue
        if _job(name.lower()) is not None:
            out.append(name.lower())
    return sorted(out)


def _job(name):
    modules = (table_queries, analytics_queries, fetch_queries)
    return next((getattr(m, name) for m in modules if hasattr(m, name)), None)


JOBS = _jobs()


def test_reference_covers_the_core_jobs():
    for name in ("silver_refresh", "monthly_summary", "range_stats", "moving_average", "location_summary"):
        assert name in JOBS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    df = _job(name)(spark, tables)
    cols, ref_rows = compare.duckdb_rows(tables, getattr(reference_sql, name.upper()))
    assert df.columns == cols
    diff = compare.differences(df.collect(), ref_rows)
    assert not diff, diff
