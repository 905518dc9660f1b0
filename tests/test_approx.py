"""Approximate and iterative jobs checked against brute force on small inputs."""

import datetime as dt
import math
import random

import numpy as np

from thermoline.operators import climate

D = dt.datetime


def test_quantiles_are_values_of_the_group_near_the_rank(spark):
    rnd = random.Random(7)
    values = [round(rnd.uniform(-5, 40), 1) for _ in range(400)]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i % 28), v, 0.0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "location string, obs_date timestamp_ntz, temp_max double, temp_min double")
    r = climate.approx_monthly_quantiles(df).first()
    ordered = sorted(values)
    n = len(values)
    assert r.n == n
    for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def brute_clip(values, sigmas=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        m, s = kept.mean(), kept.std()
        if s == 0:
            break
        keep = np.abs(kept - m) <= sigmas * s
        if keep.all():
            break
        kept, rounds = kept[keep], rounds + 1
    return kept, rounds


def brute_nn(points):
    out = {}
    for name, la, lo in points:
        best = None
        for other, la2, lo2 in points:
            if other == name:
                continue
            p1, p2 = math.radians(la), math.radians(la2)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))
            if best is None or (d, other) < best:
                best = (d, other)
        out[name] = (best[1], best[0])
    return out
