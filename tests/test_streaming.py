"""Streaming jobs: any batching, any arrival order, copies, restarts, late data.

Landing files are written by the test from made-up documents.
"""

import datetime as dt
import glob
import json
import os

from tests.conftest import payload_rows
from thermoline.streaming import late_landings, latest_readings
from thermoline.sources.tables import fresh_dir

D = dt.datetime


def doc(city, days, tmax, tmin):
    return json.dumps({"cidade_nome": city, "daily": {"time": days, "temperature_2m_max": tmax, "temperature_2m_min": tmin}})


DOCS = {
    "vila_a_2024-01-01.json": doc("Vila A", ["2024-01-01", "2024-01-02"], [30.0, 31.0], [20.0, 21.0]),
    "vila_a_2024-01-02.json": doc("Vila A", ["2024-01-02", "2024-01-03"], [32.0, None], [22.0, 23.0]),
    "vila_b_2024-01-02.json": doc("Vila B", ["2024-01-02", None], [25.0, 26.0], [15.0, 16.0]),
}
FETCHED = {
    "vila_a_2024-01-01.json": D(2024, 1, 1, 3),
    "vila_a_2024-01-02.json": D(2024, 1, 2, 3),
    "vila_b_2024-01-02.json": D(2024, 1, 2, 4),
}
EXPECTED = {
    ("Vila A", D(2024, 1, 1)): (30.0, 20.0),
    ("Vila A", D(2024, 1, 2)): (32.0, 22.0),
    ("Vila B", D(2024, 1, 2)): (25.0, 15.0),
}


def write_files(spark, folder, frames):
    """One folder per frame; modification times are spaced so the stream reads them in order."""
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
        for f in glob.glob(f"{folder}/part{i:03d}/*"):
            os.utime(f, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    return f"{folder}/part*"


def result(df):
    return {(r.location, r.obs_date): (r.temp_max, r.temp_min) for r in df.collect()}


def test_newest_reading_wins_in_any_batching(spark):
    rows = payload_rows(spark, DOCS, FETCHED)
    names = list(DOCS)
    # newest landing first, then an exact copy of the oldest one
    frames = [rows.where(f"source_name = '{n}'") for n in reversed(names)] + [rows.where(f"source_name = '{names[0]}'")]
    for per_trigger in (1, None):
        root = fresh_dir(spark, "test-stream")
        src = write_files(spark, f"{root}/in", frames)
        out = latest_readings.run(spark, src, f"{root}/table", f"{root}/ck", max_files_per_trigger=per_trigger)
        assert result(out) == EXPECTED


def test_restart_continues_from_checkpoint(spark):
    rows = payload_rows(spark, DOCS, FETCHED)
    root = fresh_dir(spark, "test-restart")
    names = list(DOCS)
    write_files(spark, f"{root}/in", [rows.where(f"source_name = '{names[1]}'")])
    first = latest_readings.run(spark, f"{root}/in/part*", f"{root}/table", f"{root}/ck")
    assert result(first)[("Vila A", D(2024, 1, 2))] == (32.0, 22.0)
    rows.where(f"source_name <> '{names[1]}'").coalesce(1).write.parquet(f"{root}/in/part900")
    again = latest_readings.run(spark, f"{root}/in/part*", f"{root}/table", f"{root}/ck")
    assert result(again) == EXPECTED


def test_late_landing_is_dropped_by_the_watermark(spark):
    docs = {
        "vila_a_2024-01-01.json": doc("Vila A", [], [], []),
        "vila_a_2024-01-10.json": doc("Vila A", [], [], []),
    }
    rows = payload_rows(spark, docs)
    late = payload_rows(spark, {"vila_b_2024-01-01.json": doc("Vila B", [], [], [])})
    root = fresh_dir(spark, "test-late")
    filler = payload_rows(spark, {"vila_c_2024-01-10.json": doc("Vila C", [], [], [])})
    # the watermark passes 2024-01-07 after the second batch; it drops late rows from the batch after next
    src = write_files(
        spark,
        f"{root}/in",
        [rows.where("snapshot_date = '2024-01-01'"), rows.where("snapshot_date = '2024-01-10'"), filler, late],
    )
    out = late_landings.run(spark, src, f"{root}/table", f"{root}/ck", delay="3 days", max_files_per_trigger=1)
    got = {r.snapshot_date: r.landings for r in out.collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 10): 2}
