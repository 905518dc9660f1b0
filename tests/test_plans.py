"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from thermoline.operators import clean, metrics
from thermoline.sources import bronze
from thermoline.sources.tables import read_input


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, data_root):
    spark.catalog.clearCache()
    payloads = read_input(spark, os.path.join(data_root, "sf0.001"), "payloads")
    return clean.build_silver(bronze.latest_landings(payloads))


def test_silver_plan_has_no_python_and_limits_before_the_shuffle(silver):
    plan = plan_text(silver)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(silver):
    plan = plan_text(silver)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "location" not in scan.split("]")[0] and "payload#" in scan


def test_document_parse_happens_once(silver):
    plan = plan_text(silver)
    assert plan.count("from_json(") == 1


def test_moving_average_window_is_partitioned(silver):
    plan = plan_text(metrics.moving_average(silver))
    assert "Window [" in plan and "SinglePartition" not in plan
