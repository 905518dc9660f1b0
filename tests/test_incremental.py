"""Incremental refresh ends with the same tables as a full rebuild, in any
batching and arrival order, across restarts."""

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from thermoline.operators import clean
from thermoline.plans import refresh
from thermoline.plans.incremental import IncrementalRefresh
from thermoline.sources import bronze
from thermoline.sources.tables import fresh_dir, read_input


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def payloads(spark, data_root):
    return read_input(spark, os.path.join(data_root, "sf0.001"), "payloads").cache()


def stage(spark, payloads, folder, n, order):
    """Split landings into ``n`` files, in the given arrival order."""
    ranked = payloads.withColumn("_b", F.ntile(n).over(Window.orderBy(*order)))
    for i in range(1, n + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        for f in glob.glob(f"{folder}/b{i:03d}/*"):
            os.utime(f, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_incremental_equals_full_rebuild(spark, payloads, direction):
    order = [F.expr(f"fetched_at {direction}"), "payload_id"]
    full = clean.build_silver(bronze.latest_landings(payloads))
    cols = ["location", "obs_date", "temp_max", "temp_min"]
    root = fresh_dir(spark, "test-incr")
    stage(spark, payloads, f"{root}/in", 5, order)
    job = IncrementalRefresh(spark, f"{root}/state")
    got = job.run(f"{root}/in/b*", f"{root}/ck", max_files_per_trigger=2)
    assert rows(got, cols) == rows(full, cols)
    for name, df in refresh.gold_tables(full).items():
        assert rows(job.gold_table(name), df.columns) == rows(df, df.columns), name
    from thermoline.operators.quality import check_gold_order

    assert check_gold_order(job.gold_table("range_stats")).first().passed


def test_restart_and_replay(spark, payloads):
    full = clean.build_silver(bronze.latest_landings(payloads))
    cols = ["location", "obs_date", "temp_max", "temp_min"]
    root = fresh_dir(spark, "test-incr-restart")
    stage(spark, payloads, f"{root}/all", 4, ["fetched_at", "payload_id"])
    job = IncrementalRefresh(spark, f"{root}/state")
    # first run sees two of the four files; a batch applied twice changes nothing
    os.makedirs(f"{root}/in", exist_ok=True)
    for i in (1, 2):
        os.rename(f"{root}/all/b{i:03d}", f"{root}/in/b{i:03d}")
    job.run(f"{root}/in/b*", f"{root}/ck")
    job.apply(spark.read.parquet(f"{root}/in/b002"))
    for i in (3, 4):
        os.rename(f"{root}/all/b{i:03d}", f"{root}/in/b{i:03d}")
    got = job.run(f"{root}/in/b*", f"{root}/ck")
    assert rows(got, cols) == rows(full, cols)
