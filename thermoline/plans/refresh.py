"""Refresh jobs: land bronze, rebuild silver, rebuild gold, export reports.

Each layer is written once and read back by the next, so a failed step leaves
the previous layer intact and later steps never re-run earlier ones.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions import documents as docs
from thermoline.operators import clean, landings, metrics, reports
from thermoline.operators.quality import WriteChecks
from thermoline.sources import bronze, fetch
from thermoline.sources.csv_export import read_csv_text, write_csv
from thermoline.sources.tables import Warehouse, checkpointed
from thermoline.sources.versions import BatchLog

SILVER = ("silver", "daily")
GOLD_NAMESPACE = "gold"


def silver_refresh(
    spark: SparkSession,
    documents: DataFrame,
    warehouse: Warehouse,
    export_root: str,
    run_ts: dt.datetime,
    keep: str = "first",
    origin: tuple[str, ...] = (),
    checks: WriteChecks | None = None,
) -> DataFrame:
    """Rebuild the silver daily table from all bronze documents.

    Replaces ``silver.daily`` and writes a dated CSV copy under
    ``export_root``.  A malformed document fails the job while the table is
    being written.  ``origin`` names document columns that settle equal file
    names and are kept in the table.  ``checks`` count faulty rows as they are
    written.  Returns the stored table.
    """
    silver = clean.build_silver(documents, run_ts=run_ts, keep=keep, origin=origin)
    warehouse.replace(checks.watched(silver) if checks else silver, *SILVER)
    stored = warehouse.read(*SILVER)
    export_silver_csv(stored, export_root, run_ts)
    return stored


def export_silver_csv(silver: DataFrame, export_root: str, run_ts: dt.datetime) -> str:
    """Write the silver rows as ``<export_root>/silver_daily_<run date>``; a rerun
    on the same day overwrites it."""
    path = f"{export_root.rstrip('/')}/silver_daily_{run_ts:%Y-%m-%d}"
    text = silver.select(
        "location",
        F.date_format("obs_date", "yyyy-MM-dd").alias("obs_date"),
        F.col("temp_max").cast("string").alias("temp_max"),
        F.col("temp_min").cast("string").alias("temp_min"),
        F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ingested_at"),
    )
    write_csv(text, path)
    return path


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables as plans over the silver rows, each in stored order."""
    return {
        "monthly_summary": metrics.monthly_summary(silver),
        "range_stats": metrics.range_stats(silver),
        "moving_average": metrics.moving_average(silver),
    }


def gold_refresh(spark: SparkSession, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the three gold tables from the silver rows.

    Range statistics are stored in descending mean range (ties by location),
    the others ascending by location then month or day.  Returns
    ``(table_name, row_count)`` counted from the stored tables.
    """
    for name, df in gold_tables(silver).items():
        warehouse.replace(df, GOLD_NAMESPACE, name)
    return table_counts(warehouse, GOLD_NAMESPACE, list(GOLD_TABLES))


GOLD_TABLES = ("monthly_summary", "range_stats", "moving_average")


def table_counts(warehouse: Warehouse, namespace: str, names: list[str]) -> DataFrame:
    parts = [
        warehouse.read(namespace, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The three reports over the stored gold tables, each in its served order."""
    return {
        "most_volatile": reports.most_volatile(warehouse.read(GOLD_NAMESPACE, "range_stats")),
        "location_summary": reports.location_summary(warehouse.read(GOLD_NAMESPACE, "monthly_summary")),
        "latest_trend": reports.latest_trend(warehouse.read(GOLD_NAMESPACE, "moving_average")),
    }


def report_export(spark: SparkSession, warehouse: Warehouse, export_root: str) -> DataFrame:
    """Write each report as CSV with a header under ``export_root/<report>``,
    replacing earlier exports.  Returns ``(report, row_count)`` of data rows
    written, counted from the files read back."""
    counts = []
    for name, df in report_frames(warehouse).items():
        path = f"{export_root.rstrip('/')}/{name}"
        text = df.select(
            *[
                F.date_format(c, "yyyy-MM-dd").alias(c) if t.startswith("timestamp") else F.col(c)
                for c, t in df.dtypes
            ]
        )
        write_csv(text, path, one_file=True)
        back = read_csv_text(spark, path, text.columns)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def land_answers(
    spark: SparkSession,
    requests: DataFrame,
    bronze_path: str,
    run_date: dt.date,
    transport: fetch.Transport | None = None,
    concurrency: int = 8,
    portion: int = 1000,
) -> None:
    """Fetch every request and land each response as ``<slug>_<run date>.json``.

    About ``portion`` requests are fetched and landed at a time.  When the run
    stops, what earlier portions landed stays.
    """
    portions = -(-requests.count() // portion)
    for k in range(portions):
        part = requests.where(F.pmod(F.xxhash64("location"), F.lit(portions)) == k)
        bronze.land(spark, fetch.as_landings(fetch.fetch_payloads(part, transport, concurrency), run_date), bronze_path)


def extract_run(
    spark: SparkSession,
    requests: DataFrame,
    bronze_path: str,
    run_date: dt.date,
    transport: fetch.Transport | None = None,
    concurrency: int = 8,
    portion: int = 1000,
) -> DataFrame:
    """Fetch and land every request; return all bronze documents.  A second run
    on the same day replaces the documents of the first."""
    land_answers(spark, requests, bronze_path, run_date, transport, concurrency, portion)
    return bronze.read_documents(spark, bronze_path)


def fetch_restart(
    spark: SparkSession,
    requests: DataFrame,
    bronze_path: str,
    run_date: dt.date,
    transport: fetch.Transport | None = None,
    concurrency: int = 8,
    portion: int = 1000,
) -> DataFrame:
    """Finish a stopped run: fetch and land only places without a landing for ``run_date``.

    Returns one row per request: ``location``, ``fetched`` (false if it had
    landed before) and ``n_days``, the days in its newest response of that date.
    """
    day = F.lit(run_date)
    missing = landings.not_landed(requests, bronze.read_landings(spark, bronze_path), day)
    # Kept, since landing changes what is missing.
    missing = checkpointed(missing)
    land_answers(spark, missing, bronze_path, run_date, transport, concurrency, portion)
    documents = bronze.read_landings(spark, bronze_path).where(F.col("snapshot_date") == day)
    days = (
        docs.inspect(documents, "payload", keep=("location", "fetched_at", "payload_id"))
        .groupBy("location")
        .agg(F.max_by(F.size("times"), F.struct("fetched_at", "payload_id")).alias("n_days"))
    )
    return (
        requests.select("location")
        .join(missing.select("location", F.lit(True).alias("_new")), "location", "left")
        .join(days, "location", "left")
        .select("location", F.coalesce("_new", F.lit(False)).alias("fetched"), "n_days")
    )


ATTEMPTS = "location string, attempt int, status int, outcome string, n_days int"


def fetch_retry(
    spark: SparkSession,
    requests: DataFrame,
    root: str,
    run_date: dt.date,
    transport: fetch.Transport | None = None,
    max_attempts: int = 4,
    first_wait: float = 1.0,
    concurrency: int = 8,
    portion: int = 1000,
) -> DataFrame:
    """Ask for every place, again for those that failed for a time, and land each usable answer.

    All places are asked once before any is asked again, so none waits for
    another.  Before each further round the wait doubles.  Answers are landed
    under ``root/bronze`` and attempts noted under ``root/attempts`` about
    ``portion`` places at a time; a run that was stopped goes on from there and
    asks only places without a final outcome.

    Returns ``location, status, attempts, outcome, n_days``: ``landed``,
    ``unusable`` (an answer that is no complete document) or ``failed``.
    """
    log = BatchLog(spark, f"{root}/attempts", ATTEMPTS)
    for attempt in range(1, max_attempts + 1):
        made = log.read()
        settled = made.where(F.col("outcome").isNotNull() | (F.col("attempt") >= attempt)).select("location")
        due = checkpointed(requests.join(settled, "location", "left_anti"))
        places = due.count()
        if places and attempt > 1:
            time.sleep(first_wait * 2 ** (attempt - 2))
        parts = -(-places // portion)
        for k in range(parts):
            part = due.where(F.pmod(F.xxhash64("location"), F.lit(parts)) == k)
            got = checkpointed(fetch.answers(part, transport, concurrency))
            seen = docs.inspect(got, "payload", keep=("location", "status", "fetched_at", "payload"))
            seen = checkpointed(seen.select("location", "status", "fetched_at", "payload", "verdict", F.size("times").alias("n_days")))
            usable = (F.col("status") < 400) & (F.col("verdict") == "ok")
            bronze.land(spark, fetch.as_landings(seen.where(usable), run_date), f"{root}/bronze")
            again = fetch.is_temporary(F.col("status")) & F.lit(attempt < max_attempts)
            outcome = F.when(usable, "landed").when(F.col("status") < 400, "unusable").when(~again, "failed")
            log.append(
                seen.select(
                    "location", F.lit(attempt).alias("attempt"), "status", outcome.alias("outcome"), F.when(usable, F.col("n_days")).alias("n_days")
                )
            )
    last = F.max_by(F.struct("status", F.col("attempt").alias("attempts"), "outcome", "n_days"), "attempt").alias("last")
    return log.read().groupBy("location").agg(last).select("location", "last.*")


def full_refresh(
    spark: SparkSession,
    requests: DataFrame,
    bronze_path: str,
    warehouse: Warehouse,
    export_root: str,
    run_ts: dt.datetime,
    run_date: dt.date | None = None,
    transport: fetch.Transport | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Fetch and land every place, rebuild silver from all of bronze, then gold.

    ``run_date`` names the landed documents (default: the day of ``run_ts``).
    Returns the gold row counts.
    """
    documents = extract_run(spark, requests, bronze_path, run_date or run_ts.date(), transport, concurrency)
    stored_silver = silver_refresh(spark, documents, warehouse, export_root, run_ts)
    return gold_refresh(spark, stored_silver, warehouse)


def land_files(spark: SparkSession, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store a drop folder's files, usable ones in the zone ``bronze`` and the
    others, with their verdict, in the zone ``quarantine``; return the bronze rows."""
    sorted_out = landings.classify_files(files)
    path = warehouse.replace(sorted_out, "landed", "files", partition_by=["zone"])
    # The schema is given because a folder without files has none to read.
    stored = spark.read.schema(sorted_out.schema).parquet(path)
    return stored.where(F.col("zone") == "bronze").drop("zone", "verdict")


def folder_refresh(
    spark: SparkSession, files: DataFrame, warehouse: Warehouse, export_root: str, run_ts: dt.datetime
) -> DataFrame:
    """Rebuild the silver table from a drop folder of JSON files.

    Each usable file is a document of its own; among files of one name in
    several folders the smallest path comes first.  Without any usable file the
    run fails and the silver table stays as it was.
    """
    documents = land_files(spark, files, warehouse)
    if documents.isEmpty():
        raise FileNotFoundError("the folder holds no usable document")
    return silver_refresh(spark, documents, warehouse, export_root, run_ts, origin=("file_name",))
