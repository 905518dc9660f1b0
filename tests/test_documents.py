"""Classification of raw files and failure on malformed documents.

Bodies below are made up for the test, including the deliberately broken ones.
"""

import pytest
from pyspark.sql import functions as F

from tests.conftest import payload_rows
from thermoline.functions import documents as docs
from thermoline.operators import clean, quality

GOOD = '{"cidade_nome": "Vila X", "daily": {"time": ["2024-01-01", null], "temperature_2m_max": [30, "29.5"], "temperature_2m_min": [null, -1.0]}}'

CASES = [
    ("a/ok.json", GOOD, "ok"),
    ("a/indented.json", '\n  {\n "cidade_nome": "S\\u00e3o",\n "daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": []}}\n', "ok"),
    ("a/two.json", GOOD + "\n" + GOOD, "not_json"),
    ("a/bom.json", "﻿" + GOOD, "not_json"),
    ("a/empty.json", "", "not_json"),
    ("a/html.json", "<!DOCTYPE html><html><body>502 Bad Gateway</body></html>", "not_json"),
    ("a/trunc.json", GOOD[:60], "not_json"),
    ("a/array.json", "[1, 2]", "not_json"),
    ("a/trailing.json", GOOD + " x", "not_json"),
    ("a/nocity.json", '{"daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": []}}', "missing_key"),
    ("a/nodaily.json", '{"cidade_nome": "X"}', "missing_key"),
    ("a/notarray.json", '{"cidade_nome": "X", "daily": {"time": "2024-01-01", "temperature_2m_max": [], "temperature_2m_min": []}}', "missing_key"),
    ("a/nullarray.json", '{"cidade_nome": "X", "daily": {"time": null, "temperature_2m_max": [], "temperature_2m_min": []}}', "missing_key"),
    ("a/nullcity.json", '{"cidade_nome": null, "daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": []}}', "null_city"),
    ("a/unequal.json", '{"cidade_nome": "X", "daily": {"time": ["2024-01-01"], "temperature_2m_max": [], "temperature_2m_min": []}}', "unequal_arrays"),
    ("a/badday.json", '{"cidade_nome": "X", "daily": {"time": ["2025-02-30"], "temperature_2m_max": [1], "temperature_2m_min": [1]}}', "bad_day"),
    ("a/dayformat.json", '{"cidade_nome": "X", "daily": {"time": ["2024-1-5"], "temperature_2m_max": [1], "temperature_2m_min": [1]}}', "bad_day"),
    ("a/comma.json", '{"cidade_nome": "X", "daily": {"time": ["2024-01-05"], "temperature_2m_max": ["12,5"], "temperature_2m_min": [1]}}', "bad_measure"),
    ("a/x.json", '{"cidade_nome": "X", "daily": {"time": ["2024-01-05"], "temperature_2m_max": [1], "temperature_2m_min": ["x"]}}', "bad_measure"),
    ("a/nan.json", '{"cidade_nome": "X", "daily": {"time": ["2024-01-05"], "temperature_2m_max": ["NaN"], "temperature_2m_min": [1]}}', "bad_measure"),
    ("a/_underscore.json", GOOD, "ok"),
]
IGNORED = [("a/ok.json.tmp", GOOD), ("a/ok.crc", GOOD), ("a/ok.JSON", GOOD)]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(n, None, len(b.encode()), b) for n, b, _ in CASES] + [(n, None, 1, b) for n, b in IGNORED]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, size_bytes bigint, body string")


def test_bronze_checks_count_defects(files):
    fields = quality.check_bronze_fields(files).first()
    # 7 bodies are not documents; two lack a key (a null or non-array value still has its key)
    assert fields.violations == 7 + 2 and fields.passed is False
    align = quality.check_bronze_alignment(files).first()
    # 7 not documents, 3 without three arrays (no daily, a string, a null), 1 unequal
    assert align.violations == 7 + 3 + 1
    assert quality.check_bronze_present(files).first().passed is True


def test_bronze_checks_on_empty_folder(spark, files):
    empty = files.where(F.lit(False))
    assert tuple(quality.check_bronze_present(empty).first()) == ("bronze_present", 1, False)
    assert tuple(quality.check_bronze_fields(empty).first()) == ("bronze_fields", 0, True)
    assert tuple(quality.check_bronze_alignment(empty).first()) == ("bronze_alignment", 0, True)


@pytest.mark.parametrize(
    "name",
    ["a/two.json", "a/trunc.json", "a/nocity.json", "a/unequal.json", "a/badday.json", "a/comma.json", "a/x.json", "a/nodaily.json"],
)
def test_flatten_fails_on_malformed_document(spark, name):
    body = dict((n, b) for n, b, _ in CASES)[name]
    df = payload_rows(spark, {"x_2024-01-05.json": body})
    with pytest.raises(Exception, match="malformed document"):
        clean.flatten_daily(df).collect()


def test_measures_from_numbers_and_text(spark):
    rows = clean.flatten_daily(payload_rows(spark, {"vila_x_2024-01-05.json": GOOD})).collect()
    assert [(r.pos, r.day, r.temp_max, r.temp_min) for r in rows] == [(0, "2024-01-01", 30.0, None), (1, None, 29.5, -1.0)]


def test_valid_day_and_measure_patterns(spark):
    df = spark.createDataFrame([("2024-02-29", "+1.5"), ("2023-02-29", "1e5"), ("24-01-01", ".5"), ("2024-13-01", "Infinity")], "d string, m string")
    got = [(r[0], r[1]) for r in df.select(docs.valid_day(F.col("d")), docs.valid_measure(F.col("m"))).collect()]
    assert got == [(True, True), (False, True), (False, True), (False, False)]


def test_null_day_reaches_silver_and_fails_the_null_check(spark):
    body = '{"cidade_nome": "X", "daily": {"time": [null, "2024-01-02"], "temperature_2m_max": [30, 31], "temperature_2m_min": [20, 21]}}'
    silver = clean.build_silver(payload_rows(spark, {"x_2024-01-05.json": body}))
    assert silver.where("obs_date IS NULL").count() == 1
    result = {r.check_name: r.violations for r in quality.check_silver_contract(silver).collect()}
    assert result["not_null_obs_date"] == 1 and result["not_null_temp_max"] == 0


def test_content_checks_share_one_parse(files):
    plan = quality.check_bronze_documents(files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert {r.check_name for r in quality.check_bronze_documents(files).collect()} == {"bronze_fields", "bronze_alignment"}
