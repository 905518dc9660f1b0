"""A small hand-worked case through every layer.

The documents below are made up for the test; expected values were worked
out by hand.
"""

import datetime as dt

import pytest

from tests.conftest import payload_rows
from thermoline.operators import clean, metrics, reports
from thermoline.sources import bronze

GOLDEN = {
    "são_paulo_2026-03-30.json": {"cidade_nome": "São Paulo", "unused": 1, "daily": {
        "time": ["2026-03-29", "2026-03-30", "2026-03-31", "2026-04-01", "2026-04-02", "2026-04-03",
                 "2026-04-04", "2026-04-05"],
        "temperature_2m_max": [30.0, 30.5, 28.0, None, 24.0, 22.0, 20.0, 21.0],
        "temperature_2m_min": [20.0, 19.5, 18.0, 17.0, 16.0, 15.0, None, 13.0]}},
    "são_paulo_2026-03-31.json": {"cidade_nome": "São Paulo", "daily": {
        "time": ["2026-04-04", "2026-04-05", "2026-04-06"],
        "temperature_2m_max": [25.0, 23.0, 26.0], "temperature_2m_min": [14.0, 12.0, 16.0]}},
    "porto_alegre_2026-03-31.json": {"cidade_nome": "Porto Alegre", "daily": {
        "time": ["2026-04-05", "2026-04-06", "2026-04-06"],
        "temperature_2m_max": [12.0, 14.0, 15.0], "temperature_2m_min": [-2.0, -2.5, 0.0]}},
    "brasília_2026-03-31.json": {"cidade_nome": "Brasília", "daily": {
        "time": ["2026-04-05", "2026-04-06"],
        "temperature_2m_max": [28.0, 28.5], "temperature_2m_min": [13.0, 13.0]}},
    "fortaleza_2026-03-30.json": {"cidade_nome": "Fortaleza", "daily": {
        "time": ["2026-04-04", "2026-04-05"],
        "temperature_2m_max": [31, "32.0"], "temperature_2m_min": [25.0, 25.0]}},
    "rio_de_janeiro_2026-03-31.json": {"cidade_nome": "Rio de Janeiro", "daily": {
        "time": ["2026-04-06"], "temperature_2m_max": [33.0], "temperature_2m_min": [24.0]}},
}

D = dt.datetime

SILVER_MOVING = [
    ("Brasília", D(2026, 4, 5), 28.0, 13.0, 28.0),
    ("Brasília", D(2026, 4, 6), 28.5, 13.0, 28.3),
    ("Fortaleza", D(2026, 4, 4), 31.0, 25.0, 31.0),
    ("Fortaleza", D(2026, 4, 5), 32.0, 25.0, 31.5),
    ("Porto Alegre", D(2026, 4, 5), 12.0, -2.0, 12.0),
    ("Porto Alegre", D(2026, 4, 6), 14.0, -2.5, 13.0),
    ("Rio de Janeiro", D(2026, 4, 6), 33.0, 24.0, 33.0),
    ("São Paulo", D(2026, 3, 29), 30.0, 20.0, 30.0),
    ("São Paulo", D(2026, 3, 30), 30.5, 19.5, 30.3),
    ("São Paulo", D(2026, 3, 31), 28.0, 18.0, 29.5),
    ("São Paulo", D(2026, 4, 2), 24.0, 16.0, 28.1),
    ("São Paulo", D(2026, 4, 3), 22.0, 15.0, 26.9),
    ("São Paulo", D(2026, 4, 4), 25.0, 14.0, 26.6),
    ("São Paulo", D(2026, 4, 5), 21.0, 13.0, 25.8),
    ("São Paulo", D(2026, 4, 6), 26.0, 16.0, 25.2),
]


@pytest.fixture(scope="module")
def silver(spark):
    docs = bronze.latest_landings(payload_rows(spark, GOLDEN))
    return clean.build_silver(docs, run_ts=D(2026, 4, 7, 6, 0)).cache()


def test_silver_rows(silver):
    got = sorted((r.location, r.obs_date, r.temp_max, r.temp_min) for r in silver.collect())
    assert got == [r[:4] for r in SILVER_MOVING]
    assert {r.ingested_at for r in silver.collect()} == {D(2026, 4, 7, 6, 0)}


def test_moving_average_in_order(silver):
    got = [tuple(r) for r in metrics.moving_average(silver).collect()]
    assert got == [(r[0], r[1], r[2], r[4]) for r in SILVER_MOVING]


def test_monthly_summary(silver):
    got = [tuple(r) for r in metrics.monthly_summary(silver).collect()]
    assert got == [
        ("Brasília", D(2026, 4, 1), 28.3, 13.0, 28.5, 13.0),
        ("Fortaleza", D(2026, 4, 1), 31.5, 25.0, 32.0, 25.0),
        ("Porto Alegre", D(2026, 4, 1), 13.0, -2.3, 14.0, -2.5),
        ("Rio de Janeiro", D(2026, 4, 1), 33.0, 24.0, 33.0, 24.0),
        ("São Paulo", D(2026, 3, 1), 29.5, 19.2, 30.5, 18.0),
        ("São Paulo", D(2026, 4, 1), 23.6, 14.8, 26.0, 13.0),
    ]


def test_range_stats_and_most_volatile(silver):
    rs = metrics.range_stats(silver)
    assert [tuple(r) for r in rs.collect()] == [
        ("Brasília", 15.3, 15.5, 15.0),
        ("Porto Alegre", 15.3, 16.5, 14.0),
        ("São Paulo", 9.4, 11.0, 7.0),
        ("Rio de Janeiro", 9.0, 9.0, 9.0),
        ("Fortaleza", 6.5, 7.0, 6.0),
    ]
    assert [tuple(r) for r in reports.most_volatile(rs).collect()] == [("Brasília", 15.3, 15.5, 15.0)]


def test_location_summary_weights_months_equally(silver):
    got = [tuple(r) for r in reports.location_summary(metrics.monthly_summary(silver)).collect()]
    assert got == [
        ("Rio de Janeiro", 33.0, 24.0, 33.0, 24.0),
        ("Fortaleza", 31.5, 25.0, 32.0, 25.0),
        ("Brasília", 28.3, 13.0, 28.5, 13.0),
        ("São Paulo", 26.6, 17.0, 30.5, 13.0),
        ("Porto Alegre", 13.0, -2.3, 14.0, -2.5),
    ]


def test_latest_trend_uses_the_global_latest_day(silver):
    got = [tuple(r) for r in reports.latest_trend(metrics.moving_average(silver)).collect()]
    assert got == [
        ("Rio de Janeiro", D(2026, 4, 6), 33.0, 33.0),
        ("Brasília", D(2026, 4, 6), 28.5, 28.3),
        ("São Paulo", D(2026, 4, 6), 26.0, 25.2),
        ("Porto Alegre", D(2026, 4, 6), 14.0, 13.0),
    ]


def test_keep_latest_prefers_newer_snapshots(spark):
    docs = bronze.latest_landings(payload_rows(spark, GOLDEN))
    rows = clean.build_silver(docs, run_ts=D(2026, 4, 7), keep="latest").where("location = 'São Paulo'").collect()
    by_day = {r.obs_date: (r.temp_max, r.temp_min) for r in rows}
    assert by_day[D(2026, 4, 5)] == (23.0, 12.0)


def test_empty_arrays_give_no_rows(spark):
    docs = {"x_2026-01-01.json": {"cidade_nome": "X", "daily": {"time": [], "temperature_2m_max": [],
                                                                 "temperature_2m_min": []}}}
    assert clean.flatten_daily(payload_rows(spark, docs)).count() == 0


def test_result_does_not_depend_on_partitioning(spark, silver):
    docs = bronze.latest_landings(payload_rows(spark, GOLDEN).repartition(5))
    again = clean.build_silver(docs, run_ts=D(2026, 4, 7, 6, 0))
    a = sorted(tuple(r) for r in metrics.monthly_summary(silver).collect())
    b = sorted(tuple(r) for r in metrics.monthly_summary(again.repartition(3)).collect())
    assert a == b
