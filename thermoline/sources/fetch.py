"""Fetching daily series from the weather service, on executors.

One HTTP GET per request row.  Requests are spread over ``concurrency``
partitions and each task calls the service sequentially, so at most
``concurrency`` calls are in flight however many places there are.  Each
response is tagged with its place name (the service does not echo it) and
becomes one landing row.  An error status, a timeout or a body that is not a
JSON object fails the task, and with it the job once Spark's task retries are
spent.  Responses land in portions while a run goes on, so a restart asks only
for the rest (see ``thermoline.plans.refresh``).

The transport is injectable: a function ``(row: dict) -> (status, body)``.
The default uses ``urllib`` against the public forecast endpoint;
``recorded_transport`` gives answers recorded earlier.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoline.sources.bronze import source_name

# Public daily-forecast endpoint of the weather service (default of the live transport).
SERVICE_URL = "https://api.open-meteo.com/v1/forecast"

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

Transport = Callable[[dict], tuple[int, str]]


def http_transport(url: str = SERVICE_URL, timeout_s: float = 30.0) -> Transport:
    """A transport doing a real GET with the request row's parameters."""

    def get(row: dict) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode(
            {
                "latitude": row["latitude"],
                "longitude": row["longitude"],
                "daily": row["daily"],
                "timezone": row["timezone"],
                "past_days": row["past_days"],
            }
        )
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return get


def with_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests carrying the answer recorded for their place, for :func:`recorded_transport`."""
    answers = responses.select(
        "location", F.col("status").alias("answer_status"), F.col("body").alias("answer_body")
    )
    return requests.join(answers, "location", "left")


def recorded_transport() -> Transport:
    """A transport giving each request the answer it carries; 404 where none was recorded."""

    def answer(row: dict) -> tuple[int, str]:
        if row["answer_body"] is None:
            return 404, "no answer recorded"
        return int(row["answer_status"]), row["answer_body"]

    return answer


def fetch_payloads(requests: DataFrame, transport: Transport | None = None, concurrency: int = 8) -> DataFrame:
    """One tagged response per request row: ``location, fetched_at, payload``.

    The per-row code is a closure, so it ships to executors by value together
    with the transport.
    """
    call = transport or http_transport()

    def tag(body: str, location: str) -> str:
        doc = json.loads(body)
        if not isinstance(doc, dict):
            raise ValueError(f"response for {location!r} is not a JSON object")
        doc["cidade_nome"] = location
        return json.dumps(doc, ensure_ascii=False, indent=2)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, body = call(row)
                if status != 200:
                    raise RuntimeError(f"weather service returned {status} for {row['location']!r}")
                out.append((row["location"], dt.datetime.now(), tag(body, row["location"])))
            yield pd.DataFrame(out, columns=["location", "fetched_at", "payload"])

    return requests.repartition(concurrency).mapInPandas(fetch, FETCHED_SCHEMA)


def is_temporary(status: Column) -> Column:
    """Whether asking again later may help: too many requests, or a fault of the service."""
    return (status == 429) | (status >= 500)


def answers(requests: DataFrame, transport: Transport | None = None, concurrency: int = 8) -> DataFrame:
    """One answer per request row, whatever it is: ``location, fetched_at, status, payload``.

    ``payload`` is the body tagged with its place, null where it is no JSON
    object.  A call without any answer counts as status 504.
    """
    call = transport or http_transport()

    def tagged(body: str, location: str) -> str | None:
        try:
            doc = json.loads(body)
        except ValueError:
            return None
        return json.dumps(doc | {"cidade_nome": location}, ensure_ascii=False) if isinstance(doc, dict) else None

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                try:
                    status, body = call(row)
                except OSError as error:
                    status, body = 504, str(error)
                payload = tagged(body, row["location"]) if status < 400 else None
                out.append((row["location"], dt.datetime.now(), status, payload))
            yield pd.DataFrame(out, columns=["location", "fetched_at", "status", "payload"])

    rows = "location string, fetched_at timestamp_ntz, status int, payload string"
    return requests.repartition(concurrency).mapInPandas(ask, rows)


def as_landings(fetched: DataFrame, run_date: dt.date) -> DataFrame:
    """Landing rows for the bronze layer: file name ``<slug>_<run date>.json``."""
    day = F.lit(run_date).cast("date")
    return fetched.select(
        # Equal ids mean copies of one landing, so they differ between runs too.
        F.xxhash64("location", "fetched_at", "payload").alias("payload_id"),
        "location",
        source_name(F.col("location"), day).alias("source_name"),
        day.alias("snapshot_date"),
        "fetched_at",
        "payload",
    )
