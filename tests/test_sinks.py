"""Writes: bronze reruns, CSV exports and report exports, read back."""

import datetime as dt


from tests.conftest import payload_rows
from thermoline.operators import clean
from thermoline.plans import refresh
from thermoline.sources import bronze
from thermoline.sources.csv_export import read_csv_text
from thermoline.sources.tables import Warehouse, fresh_dir

D = dt.datetime


def doc(city, days, tmax, tmin):
    return {"cidade_nome": city, "daily": {"time": days, "temperature_2m_max": tmax, "temperature_2m_min": tmin}}


def test_same_day_rerun_replaces_and_other_days_accumulate(spark):
    path = fresh_dir(spark, "test-bronze")
    first = {
        "vila_a_2024-01-01.json": doc("Vila A", ["2024-01-01"], [30.0], [20.0]),
        "vila_b_2024-01-01.json": doc("Vila B", ["2024-01-01"], [25.0], [15.0]),
    }
    bronze.land(spark, payload_rows(spark, first), path)
    rerun = {"vila_a_2024-01-01.json": doc("Vila A", ["2024-01-01"], [31.0], [21.0])}
    later = {"vila_a_2024-01-02.json": doc("Vila A", ["2024-01-02"], [29.0], [19.0])}
    fetched = {"vila_a_2024-01-01.json": D(2024, 1, 1, 9)}
    bronze.land(spark, payload_rows(spark, rerun, fetched), path)
    bronze.land(spark, payload_rows(spark, later), path)
    docs = bronze.read_documents(spark, path)
    assert sorted(r.source_name for r in docs.collect()) == [
        "vila_a_2024-01-01.json", "vila_a_2024-01-02.json", "vila_b_2024-01-01.json"]
    rows = {(r.location, r.day): r.temp_max for r in clean.flatten_daily(docs).collect()}
    assert rows[("Vila A", "2024-01-01")] == 31.0
    assert rows[("Vila B", "2024-01-01")] == 25.0


def test_bronze_scan_requires_documents(spark):
    import pytest

    with pytest.raises(FileNotFoundError):
        bronze.read_documents(spark, fresh_dir(spark, "test-nothing"))


def test_latest_landing_breaks_ties_by_payload_id(spark):
    same = D(2024, 1, 1, 3)
    rows = [
        (1, "A", "a_2024-01-01.json", dt.date(2024, 1, 1), same, "{}"),
        (2, "A", "a_2024-01-01.json", dt.date(2024, 1, 1), same, "{}"),
        (2, "A", "a_2024-01-01.json", dt.date(2024, 1, 1), same, "{}"),
    ]
    df = spark.createDataFrame(rows, "payload_id long, location string, source_name string, snapshot_date date, fetched_at timestamp_ntz, payload string")
    assert [r.payload_id for r in bronze.latest_landings(df).collect()] == [2]


def test_silver_csv_round_trip(spark):
    # place names below are made up for the test, with a quote and a comma
    docs = {
        "vila_a_2024-01-01.json": doc('Vila "A", Norte', ["2024-01-01", None], [30.0, -999.0], ["-2.5", 7]),
    }
    run = D(2024, 1, 2, 6, 30, 0, 120)
    silver = clean.build_silver(bronze.latest_landings(payload_rows(spark, docs)), run_ts=run)
    root = fresh_dir(spark, "test-csv")
    path = refresh.export_silver_csv(silver, root, run)
    assert path.endswith("silver_daily_2024-01-02")
    raw = "".join(r.value for r in spark.read.text(path).collect())
    assert '"Vila ""A"", Norte"' in raw
    back = read_csv_text(spark, path, ["location", "obs_date", "temp_max", "temp_min", "ingested_at"])
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == sorted([
        ('Vila "A", Norte', "2024-01-01", "30.0", "-2.5", "2024-01-02 06:30:00.000120"),
        ('Vila "A", Norte', None, "-999.0", "7.0", "2024-01-02 06:30:00.000120"),
    ], key=str)
    refresh.export_silver_csv(silver.limit(1), root, run)
    assert read_csv_text(spark, path, ["location", "obs_date", "temp_max", "temp_min", "ingested_at"]).count() == 1


def test_report_export_writes_ordered_csv(spark):
    rows = [("A", D(2024, 1, d), float(20 + d), float(10 + d), D(2024, 2, 1)) for d in range(1, 10)]
    rows += [("B", D(2024, 1, d), float(30 - d), float(5), D(2024, 2, 1)) for d in range(1, 8)]
    silver = spark.createDataFrame(rows, "location string, obs_date timestamp_ntz, temp_max double, temp_min double, ingested_at timestamp_ntz")
    wh = Warehouse(spark, fresh_dir(spark, "test-reports"), register=False)
    refresh.gold_refresh(spark, silver, wh)
    counts = {r.report: r.row_count for r in refresh.report_export(spark, wh, f"{wh.root}/reports").collect()}
    assert counts == {"most_volatile": 1, "location_summary": 2, "latest_trend": 1}
    summary = read_csv_text(spark, f"{wh.root}/reports/location_summary", ["location", "avg_max", "avg_min", "highest", "lowest"])
    assert [r.location for r in summary.collect()] == ["B", "A"]
    trend = read_csv_text(spark, f"{wh.root}/reports/latest_trend", ["location", "obs_date", "temp_max", "moving_avg_7"])
    assert [tuple(r) for r in trend.collect()] == [("A", "2024-01-09", "29.0", "26.0")]


def test_stored_range_stats_are_descending(spark):
    rows = [(f"P{i:03d}", D(2024, 1, 1), float(i % 17), 0.0, D(2024, 2, 1)) for i in range(200)]
    silver = spark.createDataFrame(rows, "location string, obs_date timestamp_ntz, temp_max double, temp_min double, ingested_at timestamp_ntz").repartition(7)
    wh = Warehouse(spark, fresh_dir(spark, "test-order"), register=False)
    refresh.gold_refresh(spark, silver, wh)
    from thermoline.operators.quality import stored_order

    stored = stored_order(wh.read("gold", "range_stats")).orderBy("_file", "_row").collect()
    keys = [(-r.avg_range, r.location) for r in stored]
    assert keys == sorted(keys)
