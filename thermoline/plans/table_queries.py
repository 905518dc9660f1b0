"""Entry points that run one job over a folder of input tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``locations``, ``payloads``, ``landing_files`` and ``daily_history`` as
``<name>.parquet``, and returns a DataFrame.  Jobs that write (bronze, silver,
gold, exports) write under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.

Silver rows are stamped with a run time; unless one is given it is the newest
``fetched_at`` among the landings, so a rebuild of the same landings is
reproducible.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators import clean, landings, metrics, quality, reports
from thermoline.plans import refresh
from thermoline.sources import bronze
from thermoline.sources.csv_export import read_csv_text
from thermoline.sources.tables import Warehouse, checkpointed, fresh_dir, read_input


# ---- inputs ---------------------------------------------------------------------------


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "payloads")


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "locations")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landing_files")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "daily_history")


def default_run_ts(payloads: DataFrame) -> dt.datetime:
    """The newest landing time (one small aggregate; falls back to now when empty)."""
    ts = payloads.agg(F.max("fetched_at")).first()[0]
    return ts if ts is not None else dt.datetime.now()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze documents as they stand after all landings: latest landing per file name."""
    return bronze.latest_landings(_payloads(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.flatten_daily(documents(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str, stored: bool = False, keep: str = "first") -> DataFrame:
    """The rows of the silver rebuild.

    Jobs that read them in several branches (a scalar subquery, a self-join)
    ask for a ``stored`` copy, which keeps the landings from being parsed once
    per branch.
    """
    payloads = _payloads(spark, tables_dir)
    rows = clean.build_silver(bronze.latest_landings(payloads), run_ts=default_run_ts(payloads), keep=keep)
    return checkpointed(rows) if stored else rows


def dated_silver(spark: SparkSession, tables_dir: str, stored: bool = False, keep: str = "first") -> DataFrame:
    """Silver rows with a non-null day."""
    return silver_rows(spark, tables_dir, stored, keep).where(F.col("obs_date").isNotNull())


# ---- catalogue, landing and bronze --------------------------------------------------------


def location_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.location_requests(_locations(spark, tables_dir))


def bronze_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every payload into a fresh bronze folder; return the surviving documents."""
    path = fresh_dir(spark, "bronze")
    bronze.land(spark, _payloads(spark, tables_dir), path)
    return bronze.read_documents(spark, path).select("source_name", "location", "snapshot_date", "payload_id", "fetched_at")


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, then read bronze back with its declared schema and describe each document."""
    path = fresh_dir(spark, "bronze")
    bronze.land(spark, _payloads(spark, tables_dir), path)
    return landings.scan_documents(bronze.read_documents(spark, path))


def flatten_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir)


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.complete_readings(readings(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedup_readings(clean.complete_readings(readings(spark, tables_dir)))


def payload_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.payload_copies(_payloads(spark, tables_dir))


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.landing_delays(_payloads(spark, tables_dir))


def orphan_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.orphan_landings(_payloads(spark, tables_dir), _locations(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.stale_locations(_payloads(spark, tables_dir), _locations(spark, tables_dir))


def extract_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.extract_resume(_payloads(spark, tables_dir), _locations(spark, tables_dir))


def approx_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.approx_daily_coverage(_payloads(spark, tables_dir))


def landing_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landings.validate_files(_files(spark, tables_dir))


def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the drop folder: accepted files become bronze rows, the rest are
    quarantined with their verdict.  Returns the accepted files."""
    warehouse = Warehouse(spark, fresh_dir(spark, "landing"), register=False)
    return refresh.land_files(spark, _files(spark, tables_dir), warehouse).select("file_name", "location", "n_days")


def folder_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver from the drop folder; return the stored rows with the file each came from."""
    files = _files(spark, tables_dir)
    root = fresh_dir(spark, "folder")
    run_ts = files.agg(F.max("modified_at")).first()[0] or dt.datetime.now()
    warehouse = Warehouse(spark, root, register=False)
    silver = refresh.folder_refresh(spark, files, warehouse, f"{root}/exports", run_ts)
    return silver.select("location", "obs_date", "temp_max", "temp_min", "file_name")


# ---- silver ------------------------------------------------------------------------------


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish silver (table and dated CSV); return the stored table."""
    payloads = _payloads(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    return refresh.silver_refresh(
        spark, bronze.latest_landings(payloads), Warehouse(spark, root), f"{root}/exports", default_run_ts(payloads)
    )


def silver_write_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish silver; return the row checks counted while it was written."""
    payloads, root, checks = _payloads(spark, tables_dir), fresh_dir(spark, "warehouse"), quality.WriteChecks()
    warehouse, run_ts = Warehouse(spark, root, register=False), default_run_ts(payloads)
    refresh.silver_refresh(spark, bronze.latest_landings(payloads), warehouse, f"{root}/exports", run_ts, checks=checks)
    return checks.results(spark)


def refresh_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its readings a rebuild keeps, and why not the others."""
    payloads = _payloads(spark, tables_dir)
    return clean.refresh_audit(payloads, bronze.latest_landings(payloads))


def silver_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(spark, tables_dir, keep="latest")


def silver_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver rows as a dated CSV and return the file read back as text."""
    payloads = _payloads(spark, tables_dir)
    run_ts = default_run_ts(payloads)
    silver = clean.build_silver(bronze.latest_landings(payloads), run_ts=run_ts)
    path = refresh.export_silver_csv(silver, fresh_dir(spark, "exports"), run_ts)
    back = read_csv_text(spark, path, ["location", "obs_date", "temp_max", "temp_min", "ingested_at"])
    return back.select(
        "location",
        F.coalesce("obs_date", F.lit("")).alias("obs_date"),
        "temp_max",
        "temp_min",
        "ingested_at",
    )


# ---- gold and reports ------------------------------------------------------------------


def daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_range(silver_rows(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_summary(silver_rows(spark, tables_dir))


def range_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.range_stats(silver_rows(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.moving_average(silver_rows(spark, tables_dir))


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_summary(metrics.monthly_summary(silver_rows(spark, tables_dir)))


def latest_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Stored, since the newest day of all places is looked up in it first.
    return reports.latest_trend(metrics.moving_average(checkpointed(metrics.newest_rows(silver_rows(spark, tables_dir)))))


def most_volatile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_volatile(metrics.range_stats(silver_rows(spark, tables_dir)))


def latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_per_location(metrics.moving_average(silver_rows(spark, tables_dir)))


def warmest_locations_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.warmest_locations_monthly(metrics.monthly_summary(silver_rows(spark, tables_dir)))


def _built_gold(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    """Publish silver and gold into a fresh warehouse; return it and the gold counts."""
    payloads = _payloads(spark, tables_dir)
    root = fresh_dir(spark, "warehouse")
    wh = Warehouse(spark, root, register=False)
    stored = refresh.silver_refresh(
        spark, bronze.latest_landings(payloads), wh, f"{root}/exports", default_run_ts(payloads)
    )
    return wh, refresh.gold_refresh(spark, stored, wh)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_gold(spark, tables_dir)[1]


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _built_gold(spark, tables_dir)
    return refresh.report_export(spark, wh, f"{wh.root}/reports")


# ---- quality checks ----------------------------------------------------------------------


def check_bronze_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_bronze_present(_files(spark, tables_dir))


def check_bronze_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_bronze_fields(_files(spark, tables_dir))


def check_bronze_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_bronze_alignment(_files(spark, tables_dir))


def check_silver_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/daily_history.parquet"
    return quality.check_silver_schema(spark, spark.read.parquet(path).schema)


def check_silver_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_silver_contract(_history(spark, tables_dir))


def check_silver_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_silver_unique(_history(spark, tables_dir))


def check_silver_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_silver_bounds(_history(spark, tables_dir))


def _gold_checks(spark: SparkSession, wh: Warehouse, expected) -> list[DataFrame]:
    return [
        quality.check_gold_tables(spark, wh),
        quality.check_gold_order(wh.read("gold", "range_stats")),
        quality.check_gold_contract(wh.read("gold", "moving_average")),
        quality.check_gold_coverage(wh.read("gold", "range_stats"), expected),
    ]


def check_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _built_gold(spark, tables_dir)
    return quality.check_gold_tables(spark, wh)


def check_gold_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _built_gold(spark, tables_dir)
    return quality.check_gold_order(wh.read("gold", "range_stats"))


def check_gold_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _built_gold(spark, tables_dir)
    return quality.check_gold_contract(wh.read("gold", "moving_average"))


def _catalogue_size(spark: SparkSession, tables_dir: str):
    return _locations(spark, tables_dir).select(F.count(F.lit(1))).scalar()


def check_gold_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _built_gold(spark, tables_dir)
    return quality.check_gold_coverage(wh.read("gold", "range_stats"), _catalogue_size(spark, tables_dir))


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check over the landing folder, the stored daily table and the gold
    tables.  When the gold tables can't be built, their checks fail and the others still report."""
    files, history = _files(spark, tables_dir), _history(spark, tables_dir)
    try:
        wh, _ = _built_gold(spark, tables_dir)
        gold = _gold_checks(spark, wh, _catalogue_size(spark, tables_dir))
    except (PySparkException, Py4JJavaError):
        gold = [quality.gold_not_built(spark)]
    results = [
        quality.check_bronze_present(files),
        quality.check_bronze_documents(files),
        check_silver_schema(spark, tables_dir),
        quality.check_silver_contract(history),
        quality.check_silver_unique(history),
        quality.check_silver_bounds(history),
        *gold,
    ]
    return quality.union_all(results)


# ---- streaming ---------------------------------------------------------------------------


def stream_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payloads table through the newest-reading upsert."""
    from thermoline.streaming import latest_readings
    from thermoline.streaming.inputs import table_glob

    root = fresh_dir(spark, "stream-latest")
    return latest_readings.run(spark, table_glob(tables_dir, "payloads"), f"{root}/table", f"{root}/checkpoint")


def stream_late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payloads table through the watermarked per-day landing count."""
    from thermoline.streaming import late_landings
    from thermoline.streaming.inputs import table_glob

    root = fresh_dir(spark, "stream-late")
    return late_landings.run(spark, table_glob(tables_dir, "payloads"), f"{root}/table", f"{root}/checkpoint")


# ---- incremental refresh -----------------------------------------------------------------


def silver_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the payloads table as a stream of landings into an incrementally
    maintained silver table; return the silver rows."""
    from thermoline.plans.incremental import IncrementalRefresh
    from thermoline.streaming.inputs import table_glob

    root = fresh_dir(spark, "incremental")
    job = IncrementalRefresh(spark, f"{root}/state", gold=False)
    return job.run(table_glob(tables_dir, "payloads"), f"{root}/checkpoint")


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``silver_incremental_refresh``, also keeping the gold tables current;
    return the gold row counts."""
    from thermoline.plans.incremental import IncrementalRefresh
    from thermoline.streaming.inputs import table_glob

    root = fresh_dir(spark, "incremental")
    job = IncrementalRefresh(spark, f"{root}/state", gold=True)
    job.run(table_glob(tables_dir, "payloads"), f"{root}/checkpoint")
    return job.gold_counts()


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings with the number of the batch in which they arrived; others have not arrived."""
    batches = read_input(spark, tables_dir, "landing_batches").select("payload_id", "batch_no")
    return _payloads(spark, tables_dir).join(batches, "payload_id")


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each arrival batch changed in the silver daily table."""
    from thermoline.plans.incremental import IncrementalRefresh

    job = IncrementalRefresh(spark, fresh_dir(spark, "feed"), gold=False)
    job.apply(_arrivals(spark, tables_dir))
    return job.feed().select("batch_no", "location", "obs_date", "change", "temp_max", "temp_min")


def batch_withdraw(spark: SparkSession, tables_dir: str, batch_no: int | None = None) -> DataFrame:
    """Take an arrival batch, by default the largest, back out of the daily and gold tables; return the changed days."""
    from thermoline.plans.incremental import IncrementalRefresh

    if batch_no is None:
        sizes = read_input(spark, tables_dir, "landing_batches").groupBy("batch_no").count()
        largest = sizes.orderBy(F.desc("count"), "batch_no").first()
        batch_no = largest.batch_no if largest else -1
    job = IncrementalRefresh(spark, fresh_dir(spark, "withdraw"))
    job.apply(_arrivals(spark, tables_dir))
    status = F.expr("CASE change WHEN 'insert' THEN 'added' WHEN 'delete' THEN 'removed' ELSE 'changed' END").alias("status")
    new = [F.when(F.col("change") != "delete", F.col(c)).alias(a) for c, a in (("temp_max", "new_max"), ("temp_min", "new_min"))]
    return job.withdraw(batch_no).select("location", "obs_date", status, "old_max", "old_min", *new)
