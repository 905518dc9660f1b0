"""A drop folder of JSON files becomes the silver table (files made up for the test)."""

import datetime as dt
import json

import pytest

from thermoline import schemas
from thermoline.plans import refresh, table_queries
from thermoline.sources.tables import Warehouse, fresh_dir


def document(tmax, place="Vila A"):
    days = {"time": ["2024-01-01", None], "temperature_2m_max": [tmax, None], "temperature_2m_min": [10.0, 9.0]}
    return json.dumps({"cidade_nome": place, "daily": days})


def files(spark, bodies):
    at = dt.datetime(2024, 1, 5)
    return spark.createDataFrame([(n, at, len(b), b) for n, b in bodies.items()], schemas.LANDING_FILES)


def test_smallest_name_then_smallest_path_wins(spark):
    root = fresh_dir(spark, "test-folder")
    warehouse = Warehouse(spark, root, register=False)
    bodies = {
        "inbox/a/vila_2024-01-02.json": document(30.0),
        "inbox/c/vila_2024-01-01.json": document(31.0),
        "inbox/b/vila_2024-01-01.json": document(32.0),
        "inbox/b/_vila_b.json": document("25.5", "Vila B"),
        "inbox/b/broken.json": "{",
        "inbox/b/vila_2024-01-01.json.tmp": document(99.0),
    }
    rows = refresh.folder_refresh(spark, files(spark, bodies), warehouse, f"{root}/out", dt.datetime(2024, 1, 6)).collect()
    assert {(r.location, r.temp_max, r.file_name) for r in rows} == {
        ("Vila A", 32.0, "inbox/b/vila_2024-01-01.json"),
        ("Vila B", 25.5, "inbox/b/_vila_b.json"),
    }
    landed = {r.file_name: (r.zone, r.verdict, r.snapshot_date) for r in warehouse.read("landed", "files").collect()}
    assert landed["inbox/b/broken.json"] == ("quarantine", "not_json", dt.date(2024, 1, 5))
    assert landed["inbox/a/vila_2024-01-02.json"] == ("bronze", "ok", dt.date(2024, 1, 2))


@pytest.mark.parametrize("bodies", [{}, {"inbox/a.json": ""}])
def test_without_usable_files_silver_stays(spark, bodies):
    root = fresh_dir(spark, "test-folder")
    warehouse = Warehouse(spark, root, register=False)
    refresh.folder_refresh(spark, files(spark, {"x.json": document(30.0)}), warehouse, f"{root}/out", dt.datetime(2024, 1, 6))
    with pytest.raises(FileNotFoundError):
        refresh.folder_refresh(spark, files(spark, bodies), warehouse, f"{root}/out", dt.datetime(2024, 1, 7))
    assert warehouse.read("silver", "daily").first().temp_max == 30.0


def test_checks_report_when_gold_cannot_be_built(spark, data_root, tmp_path):
    for name in ("locations", "landing_files", "daily_history", "payloads"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "payloads":
            table = table.limit(3).selectExpr(*table.columns[:-1], "'{' AS payload")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    results = {r.check_name: r.passed for r in table_queries.quality_suite(spark, str(tmp_path)).collect()}
    assert results["bronze_present"] and not results["gold_order"] and len(results) == len(set(results))
