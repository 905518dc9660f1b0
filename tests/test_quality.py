"""Each data-quality check seen to pass and to fail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoline import schemas
from thermoline.operators import quality
from thermoline.plans import refresh
from thermoline.sources.tables import Warehouse, checkpointed, fresh_dir

D = dt.datetime
NOW = D(2024, 3, 1)


def daily(spark, rows):
    return spark.createDataFrame([(*r, NOW) for r in rows], schemas.DAILY)


def as_dict(df):
    return {r.check_name: (r.violations, r.passed) for r in df.collect()}


def test_missing_value_check_counts_nulls_and_nan(spark):
    df = daily(spark, [("A", D(2024, 1, 1), 1.0, 2.0), (None, None, float("nan"), None), ("A", D(2024, 1, 1), 1.0, 2.0)])
    assert as_dict(quality.check_silver_contract(df)) == {
        "not_null_location": (1, False),
        "not_null_obs_date": (1, False),
        "not_null_temp_max": (1, False),
        "not_null_temp_min": (1, False),
    }


def test_unique_counts_surplus_rows(spark):
    row = ("A", D(2024, 1, 1), 1.0, 2.0)
    df = daily(spark, [row, row, row, (None, None, 1.0, 1.0), (None, None, 2.0, 2.0), ("a", D(2024, 1, 1), 1.0, 2.0)])
    assert as_dict(quality.check_silver_unique(df)) == {"silver_unique": (3, False)}
    assert as_dict(quality.check_silver_unique(df.limit(0))) == {"silver_unique": (0, True)}


def test_bounds_are_strict(spark):
    df = daily(spark, [("A", D(2024, 1, 1), 50.0, -10.0), ("A", D(2024, 1, 2), -10.0, 60.0), ("A", D(2024, 1, 3), float("nan"), None)])
    assert as_dict(quality.check_silver_bounds(df)) == {
        "max_above_lower": (1, False),
        "max_below_upper": (1, False),
        "min_above_lower": (1, False),
    }
    ok = daily(spark, [("A", D(2024, 1, 1), 30.0, 60.0)])
    assert all(p for _, p in as_dict(quality.check_silver_bounds(ok)).values())


def test_bounds_fail_on_empty_table(spark):
    assert as_dict(quality.check_silver_bounds(daily(spark, []))) == {
        "max_above_lower": (0, False),
        "max_below_upper": (0, False),
        "min_above_lower": (0, False),
    }


def test_schema_check(spark):
    assert as_dict(quality.check_silver_schema(spark, schemas.DAILY)) == {"silver_columns": (0, True), "silver_types": (0, True)}
    bad = T.StructType([T.StructField("location", T.StringType()), T.StructField("obs_date", T.TimestampType()),
                        T.StructField("temp_max", T.StringType()), T.StructField("temp_min", T.DoubleType())])
    assert as_dict(quality.check_silver_schema(spark, bad)) == {"silver_columns": (1, False), "silver_types": (2, False)}


@pytest.fixture()
def gold(spark):
    silver = daily(spark, [
        ("A", D(2024, 1, 1), 30.0, 10.0), ("A", D(2024, 1, 2), 31.0, 12.0),
        ("B", D(2024, 1, 1), 20.0, 15.0), ("C", D(2024, 2, 1), 25.0, 5.0),
    ])
    wh = Warehouse(spark, fresh_dir(spark, "test-gold"), register=False)
    counts = {r.table_name: r.row_count for r in refresh.gold_refresh(spark, silver, wh).collect()}
    assert counts == {"monthly_summary": 3, "range_stats": 3, "moving_average": 4}
    return wh


def test_gold_checks_pass(spark, gold):
    assert as_dict(quality.check_gold_tables(spark, gold)) == {"gold_tables": (0, True), "monthly_summary_columns": (0, True)}
    assert as_dict(quality.check_gold_order(gold.read("gold", "range_stats"))) == {"gold_order": (0, True)}
    assert as_dict(quality.check_gold_contract(gold.read("gold", "moving_average"))) == {"gold_moving_avg_not_null": (0, True)}
    assert as_dict(quality.check_gold_coverage(gold.read("gold", "range_stats"), 3)) == {"gold_coverage": (0, True)}
    assert as_dict(quality.check_gold_coverage(gold.read("gold", "range_stats"), 5)) == {"gold_coverage": (2, False)}


def test_gold_order_detects_ascending_storage(spark, gold):
    rs = gold.read("gold", "range_stats")
    gold.replace(rs.orderBy("avg_range").coalesce(1), "gold", "range_stats_asc")
    assert as_dict(quality.check_gold_order(gold.read("gold", "range_stats_asc")))["gold_order"][1] is False


def test_gold_tables_detects_missing(spark, gold):
    wh = Warehouse(spark, fresh_dir(spark, "test-empty"), register=False)
    assert as_dict(quality.check_gold_tables(spark, wh)) == {"gold_tables": (3, False), "monthly_summary_columns": (6, False)}
    narrowed = checkpointed(gold.read("gold", "monthly_summary").drop("abs_min"))
    gold.replace(narrowed, "gold", "monthly_summary")
    assert as_dict(quality.check_gold_tables(spark, gold))["monthly_summary_columns"] == (1, False)


def test_gold_contract_detects_null(spark):
    df = spark.createDataFrame([("A", NOW, 1.0, None)], "location string, obs_date timestamp_ntz, temp_max double, moving_avg_7 double")
    assert as_dict(quality.check_gold_contract(df)) == {"gold_moving_avg_not_null": (1, False)}


def test_coverage_counts_null_location(spark):
    df = spark.createDataFrame([(None, 1.0), ("A", 2.0)], "location string, avg_range double")
    assert as_dict(quality.check_gold_coverage(df, F.lit(2)))["gold_coverage"] == (0, True)
