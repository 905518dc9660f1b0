"""Rounding, strict documents, CSV text and landings that must survive errors."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import payload_rows
from thermoline.functions import documents, numeric
from thermoline.operators import clean
from thermoline.sources import bronze, csv_export

BODY = '{"cidade_nome": "A", "daily": {"time": ["2025-01-01"], "temperature_2m_max": [20.5], "temperature_2m_min": [10]}}'


def test_means_round_stored_values_once(spark):
    df = spark.createDataFrame([(25.0499,)], "x double")
    assert df.agg(numeric.exact_mean("x")).first()[0] == 25.0


# Deliberately corrupted bodies, made up for the test.
@pytest.mark.parametrize("bad", [BODY + "]", BODY + "] junk", BODY + "],[1", BODY.replace('"', "'"), BODY + "," + BODY])
def test_only_one_whole_object_is_a_document(spark, bad):
    rows = spark.createDataFrame([(BODY,), (bad,)], "body string")
    found = documents.inspect(rows, "body", keep=("body",)).select("body", "verdict").collect()
    assert {r.body: r.verdict for r in found} == {BODY: "ok", bad: "not_json"}


def test_null_place_does_not_hide_unequal_arrays(spark):
    doc = {"cidade_nome": None, "daily": {"time": ["2025-01-01"], "temperature_2m_max": [], "temperature_2m_min": [1]}}
    rows = payload_rows(spark, {"a_2025-01-01.json": doc})
    with pytest.raises(Exception, match="unequal_arrays"):
        clean.flatten_daily(rows).collect()


def test_csv_keeps_spaces_and_has_one_header(spark, tmp_path):
    df = spark.createDataFrame([("Vila A ",), (" B",)], "location string").repartition(2)
    csv_export.write_csv(df, str(tmp_path / "out"), one_file=True)
    parts = [p for p in os.listdir(tmp_path / "out") if p.startswith("part-")]
    lines = [line for p in parts for line in (tmp_path / "out" / p).read_text().splitlines()]
    assert sorted(lines) == [" B", "Vila A ", "location"]


def test_a_stopped_landing_leaves_bronze_as_it_was(spark, tmp_path):
    path = str(tmp_path / "bronze")
    bronze.land(spark, payload_rows(spark, {"a_2025-01-01.json": BODY}), path)
    later = payload_rows(spark, {"b_2025-01-01.json": BODY})
    with pytest.raises(Exception, match="stopped"):
        bronze.land(spark, later.withColumn("location", F.raise_error(F.lit("stopped"))), path)
    assert [r.source_name for r in bronze.read_documents(spark, path).collect()] == ["a_2025-01-01.json"]
    bronze.land(spark, later, path)
    assert bronze.read_documents(spark, path).count() == 2
