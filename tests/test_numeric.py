"""Exact means and half-away-from-zero rounding against Python's decimal module."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window

from thermoline.operators import metrics
from thermoline.functions.numeric import exact, exact_mean, exact_mean_over, round_decimal, round_half_up


def expected_mean(values):
    exact_values = [Decimal(str(v)) for v in values]
    return float((sum(exact_values) / len(exact_values)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_exact_mean_matches_decimal_on_random_groups(spark):
    rnd = random.Random(11)
    rows, want = [], {}
    for g in range(400):
        n = rnd.randint(1, 12)
        # one-decimal values; small ranges make exact .x5 ties frequent
        values = [round(rnd.choice([-1, 1]) * rnd.randint(0, 60) / 10 + rnd.choice([0, -999.0, 25.0]), 1) for _ in range(n)]
        want[g] = expected_mean(values)
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("v").alias("m")).collect()}
    assert got == want


def test_window_mean_and_rounding(spark):
    df = spark.createDataFrame([(1, 28.0), (2, 28.5), (3, -2.0), (4, -2.5)], "i int, v double")
    w = Window.orderBy("i").rowsBetween(-1, 0)
    got = [r.m for r in df.select(exact_mean_over("v", w).alias("m")).orderBy("i").collect()]
    assert got == [28.0, 28.3, 13.3, -2.3]
    vals = spark.createDataFrame([(25.849999999999998,), (-0.05,), (0.05,), (30.5 - 19.4,)], "v double")
    assert [r[0] for r in vals.select(round_half_up("v")).collect()] == [25.8, -0.1, 0.1, 11.1]
    diff = spark.createDataFrame([(30.5, 19.4)], "a double, b double").select(round_decimal(exact("a") - exact("b"))).first()[0]
    assert diff == 11.1


def test_values_are_rounded_once_and_may_be_of_any_size(spark):
    days = [("a", 25.04999999996, 5.0), ("b", 1e300, 1.0), ("b", 3.0, 1.0), ("c", -25.05, -30.0), ("d", None, None)]
    silver = spark.createDataFrame([(p, dt.datetime(2024, 1, k + 1), x, y) for k, (p, x, y) in enumerate(days)],
                                   "location string, obs_date timestamp_ntz, temp_max double, temp_min double")
    months = {r.location: (r.avg_max, r.abs_max) for r in metrics.monthly_summary(silver).collect()}
    assert months == {"a": (25.0, 25.0), "b": (5e299, 1e300), "c": (-25.1, -25.1), "d": (None, None)}
    ranges = {r.location: (r.avg_range, r.max_range) for r in metrics.range_stats(silver).collect()}
    assert ranges == {"a": (20.0, 20.0), "b": (5e299, 1e300), "c": (5.0, 5.0), "d": (None, None)}
    assert {r.location: r.moving_avg_7 for r in metrics.moving_average(silver).collect()}["a"] == 25.0
    assert [r.daily_range for r in metrics.daily_range(silver.where("location = 'a'")).collect()] == [20.0]
