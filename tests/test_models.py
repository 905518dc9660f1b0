"""Climate clusters and the next-day forecast on small made-up series."""

import datetime as dt
import math

from thermoline.operators import models

D = dt.datetime


def series(name, base, amp, days=730, start=D(2020, 1, 1)):
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        s = math.sin(2 * math.pi * i / 365.25)
        out.append((name, d, round(base + amp * s + (i % 3) * 0.1, 1), round(base - 8 + amp * s, 1)))
    return out


def test_clusters_separate_distinct_climates(spark):
    rows = series("Hot 1", 32, 2) + series("Hot 2", 31.5, 2) + series("Cold 1", 8, 10) + series("Cold 2", 8.5, 10)
    df = spark.createDataFrame(rows, "location string, obs_date timestamp_ntz, temp_max double, temp_min double")
    got = {r.location: r.cluster for r in models.climate_clusters(df, k=2).collect()}
    assert got["Hot 1"] == got["Hot 2"] != got["Cold 1"] == got["Cold 2"]


def test_forecast_scores_against_persistence(spark):
    rows = series("A", 25, 5) + series("B", 15, 8)
    rows.append(("A", D(2022, 1, 1), -999.0, -999.0))
    df = spark.createDataFrame(rows, "location string, obs_date timestamp_ntz, temp_max double, temp_min double")
    out = {r.location: r for r in models.next_day_forecast(df).collect()}
    assert set(out) == {"A", "B"}
    for r in out.values():
        assert r.n > 100 and r.mae_model >= 0 and r.mae_persistence >= 0 and r.skill is not None
