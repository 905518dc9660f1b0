"""The change feed, withdrawals and stopped runs, against full rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

from thermoline.operators import clean
from thermoline.plans import refresh, table_queries
from thermoline.plans.incremental import IncrementalRefresh
from thermoline.sources import bronze, versions
from thermoline.sources.tables import Warehouse, fresh_dir, read_input

MEASURES = ["location", "obs_date", "temp_max", "temp_min"]


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def full(landings):
    return clean.build_silver(bronze.latest_landings(landings))


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """Landings in four arrival batches; the last two also hold reruns and copies of earlier ones."""
    found = read_input(spark, os.path.join(data_root, "sf0.001"), "payloads").withColumn("batch_no", F.col("payload_id") % 4)
    again = found.where("batch_no < 2 AND payload_id % 3 = 0")
    later = again.select(
        (F.col("payload_id") + 1_000_000).alias("payload_id"), "location", "source_name", "snapshot_date",
        (F.col("fetched_at") + F.expr("INTERVAL 90 DAYS")).alias("fetched_at"),
        F.regexp_replace("payload", r"(\d)\.(\d)", "$1.5").alias("payload"), (F.col("batch_no") + 2).alias("batch_no"),
    )
    return found.unionByName(later).unionByName(found.where("batch_no = 3")).checkpoint()


def test_feed_has_what_each_batch_changed(spark, arrivals):
    job = IncrementalRefresh(spark, fresh_dir(spark, "test-feed"), gold=False)
    job.apply(arrivals)
    feed, before = job.feed().collect(), {}
    for batch in range(4):
        after = {r[:2]: r[2:] for r in rows(full(arrivals.where(F.col("batch_no") <= batch)), MEASURES)}
        wanted = {(k, "insert", v) for k, v in after.items() if k not in before}
        wanted |= {(k, "delete", v) for k, v in before.items() if k not in after}
        wanted |= {(k, "update", v) for k, v in after.items() if before.get(k, v) != v}
        found = [((r.location, r.obs_date), r.change, (r.temp_max, r.temp_min)) for r in feed if r.batch_no == batch]
        assert set(found) == wanted and len(found) == len(wanted)
        before = after
    assert {"insert", "update"} <= {r.change for r in feed}


def check_tables(job, landings):
    silver = full(landings)
    assert rows(job.silver(), MEASURES) == rows(silver, MEASURES)
    for name, table in refresh.gold_tables(silver).items():
        assert rows(job.gold_table(name), table.columns) == rows(table), name


def test_batches_one_by_one_and_a_withdrawal(spark, arrivals):
    job = IncrementalRefresh(spark, fresh_dir(spark, "test-withdraw"))
    for batch in range(4):
        job.apply(arrivals.where(F.col("batch_no") == batch))
    old = job.silver().checkpoint()
    check_tables(job, arrivals)
    changed = job.withdraw(2)
    rest = arrivals.where("batch_no <> 2")
    check_tables(job, rest)
    differing = set(rows(old, MEASURES)) ^ set(rows(full(rest), MEASURES))
    assert {(r.location, r.obs_date) for r in changed.collect()} == {r[:2] for r in differing}
    assert rows(job.withdraw(2)) == rows(changed)
    assert job.withdraw(77).isEmpty()
    check_tables(job, rest)


def test_a_run_stopped_at_any_write_is_made_up_by_the_next(spark, arrivals, monkeypatch):
    """Each write in turn fails after its rows are written; the batch is then applied again."""
    job = IncrementalRefresh(spark, fresh_dir(spark, "test-stops"))
    job.apply(arrivals.where("batch_no < 2"), 0)
    write, done = versions.BatchLog._write, []

    def stopping(log, frame, name):
        if len(done) == len(set(done)) and log.path not in done:
            done.append(log.path)
            frame.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.path}/{name}")
            raise InterruptedError
        write(log, frame, name)

    monkeypatch.setattr(versions.BatchLog, "_write", stopping)
    for _ in range(8):
        try:
            job.apply(arrivals.where("batch_no >= 2"), 1)
            break
        except InterruptedError:
            pass
    assert len(done) == 6
    check_tables(job, arrivals)


def test_replaced_table_stays_until_the_new_one_is_complete(spark):
    warehouse = Warehouse(spark, fresh_dir(spark, "test-replace"), register=False)
    warehouse.replace(spark.range(3), "silver", "daily")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).alias("id")), "silver", "daily")
    assert warehouse.read("silver", "daily").count() == 3
    warehouse.replace(warehouse.read("silver", "daily").where("id > 0"), "silver", "daily")
    assert warehouse.read("silver", "daily").count() == 2


def test_joined_batches_read_the_same(spark):
    log = versions.BatchLog(spark, fresh_dir(spark, "test-log"), "id long")
    assert log.read().isEmpty() and log.last() == -1
    for batch in (0, 5, 5, 3):
        log.append(spark.range(batch, batch + 2), batch)
    before = rows(log.read())
    log.join_batches()
    assert len(log.folders()) == 1 and rows(log.read()) == before == [(0, 0), (1, 0), (5, 5), (6, 5)]
    assert log.append(spark.range(1)) == 6 and log.batch(6).count() == 1 and log.batch(5).count() == 2


def test_withdrawing_the_largest_batch_of_the_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = table_queries.batch_withdraw(spark, tables)
    assert found.columns == ["location", "obs_date", "status", "old_max", "old_min", "new_max", "new_min"]
    batches = read_input(spark, tables, "landing_batches")
    largest = batches.groupBy("batch_no").count().orderBy(F.desc("count"), "batch_no").first().batch_no
    payloads = read_input(spark, tables, "payloads")
    rest = payloads.join(batches.where(F.col("batch_no") == largest), "payload_id", "left_anti")
    old, new = ({r[:2]: r[2:] for r in rows(full(x), MEASURES)} for x in (payloads, rest))
    none = (None, None)
    wanted = {(*k, *old.get(k, none), *new.get(k, none)) for k in old | new if old.get(k) != new.get(k)}
    assert {(r.location, r.obs_date, r.old_max, r.old_min, r.new_max, r.new_min) for r in found.collect()} == wanted
