"""Jobs without an exact SQL statement, checked on the sf0.01 tables against
brute force (approximations, clipping) or against reference SQL after a
write and read back (stored gold tables, exported reports)."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoline.operators import climate
from tests import compare
from thermoline.plans import refresh, reference_sql, table_queries
from thermoline.sources.csv_export import read_csv_text
from thermoline.sources.tables import Warehouse, fresh_dir


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def silver(spark, tables):
    return table_queries.silver_rows(spark, tables)


def test_quantiles_within_rank_tolerance(silver):
    dated = silver.where(F.col("obs_date").isNotNull())
    got = climate.approx_monthly_quantiles(dated).collect()
    groups = collections.defaultdict(list)
    for r in dated.select("location", F.trunc("obs_date", "month").alias("m"), "temp_max").collect():
        groups[(r.location, r.m)].append(r.temp_max)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.location, r.month)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r, q)


def test_stored_gold_and_reports_match_reference(spark, tables, silver):
    wh = Warehouse(spark, fresh_dir(spark, "test-gold-ref"), register=False)
    refresh.gold_refresh(spark, silver, wh)
    for name, sql in (("monthly_summary", reference_sql.MONTHLY_SUMMARY), ("range_stats", reference_sql.RANGE_STATS),
                      ("moving_average", reference_sql.MOVING_AVERAGE)):
        _, ref = compare.duckdb_rows(tables, sql)
        assert not compare.differences(wh.read("gold", name).collect(), ref), name
    export = f"{wh.root}/reports"
    counts = {r.report: r.row_count for r in refresh.report_export(spark, wh, export).collect()}
    _, summary = compare.duckdb_rows(tables, reference_sql.LOCATION_SUMMARY + " ORDER BY avg_max DESC, location")
    back = read_csv_text(spark, f"{export}/location_summary", ["location", "avg_max", "avg_min", "highest", "lowest"])
    assert [r.location for r in back.collect()] == [r[0] for r in summary]
    assert counts["location_summary"] == len(summary)
    _, trend = compare.duckdb_rows(tables, reference_sql.LATEST_TREND)
    assert counts["latest_trend"] == len(trend) and counts["most_volatile"] == 1
