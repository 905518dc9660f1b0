"""Entry points that call the weather service for a catalogue of places.

Each function takes ``(spark, tables_dir)``.  Answers come from the table
``service_responses``; with ``live`` they come from the service itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators import landings
from thermoline.plans import refresh
from thermoline.sources import bronze, fetch
from thermoline.sources.tables import Warehouse, fresh_dir, read_input


def _requests(spark: SparkSession, tables_dir: str, live: bool) -> tuple[DataFrame, fetch.Transport]:
    requests = landings.location_requests(read_input(spark, tables_dir, "locations"))
    if live:
        return requests, fetch.http_transport()
    return fetch.with_answers(requests, read_input(spark, tables_dir, "service_responses")), fetch.recorded_transport()


def _run_date(spark: SparkSession, tables_dir: str, live: bool) -> dt.date:
    """Today, or for recorded answers the newest run date among the landings."""
    newest = None if live else read_input(spark, tables_dir, "payloads").agg(F.max("snapshot_date")).first()[0]
    return newest or dt.date.today()


def fetch_payloads(spark: SparkSession, tables_dir: str, live: bool = False) -> DataFrame:
    """One response per catalogue place, tagged with its name."""
    return fetch.fetch_payloads(*_requests(spark, tables_dir, live))


def extract_run(spark: SparkSession, tables_dir: str, live: bool = False) -> DataFrame:
    """Fetch every catalogue place and land the responses in a fresh bronze folder."""
    requests, transport = _requests(spark, tables_dir, live)
    day = _run_date(spark, tables_dir, live)
    documents = refresh.extract_run(spark, requests, fresh_dir(spark, "bronze"), day, transport)
    return documents.select("source_name", "location", "snapshot_date", "payload_id", "fetched_at")


def fetch_restart(spark: SparkSession, tables_dir: str, live: bool = False) -> DataFrame:
    """Finish the newest run in ``payloads``: fetch the places that it lacks."""
    requests, transport = _requests(spark, tables_dir, live)
    day = _run_date(spark, tables_dir, live=False)
    path = fresh_dir(spark, "bronze")
    bronze.land(spark, read_input(spark, tables_dir, "payloads").where(F.col("snapshot_date") == F.lit(day)), path)
    return refresh.fetch_restart(spark, requests, path, day, transport)


def fetch_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every place that has a recorded answer, asking again after temporary errors; list what became of each."""
    answers = read_input(spark, tables_dir, "service_responses")
    requests = fetch.with_answers(answers.select("location"), answers)
    day = _run_date(spark, tables_dir, live=False)
    return refresh.fetch_retry(spark, requests, fresh_dir(spark, "fetch-retry"), day, fetch.recorded_transport(), first_wait=0.1)


def full_refresh(spark: SparkSession, tables_dir: str, live: bool = False, root: str | None = None) -> DataFrame:
    """Fetch and land every place, then rebuild silver and gold; return gold row counts.

    ``root`` holds bronze, the tables and the exports from run to run.  Without
    it a fresh folder starts from the landings in ``payloads``.
    """
    requests, transport = _requests(spark, tables_dir, live)
    day = _run_date(spark, tables_dir, live)
    keep = root is not None
    root = root or fresh_dir(spark, "full-refresh")
    if not keep:
        bronze.land(spark, read_input(spark, tables_dir, "payloads"), f"{root}/bronze")
    warehouse = Warehouse(spark, f"{root}/warehouse", register=keep)
    return refresh.full_refresh(
        spark, requests, f"{root}/bronze", warehouse, f"{root}/exports", dt.datetime.now(), day, transport
    )
