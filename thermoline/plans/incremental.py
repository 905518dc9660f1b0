"""The daily and gold tables kept current, batch by batch.

Everything is kept in append-only logs under one root folder, one entry for
each processed batch:

* ``landings``   which landings arrived in the batch;
* ``readings``   their complete readings;
* ``withdrawn``  arrival batches taken back out;
* ``changes``    what the batch changed in the daily table: the feed for copies kept elsewhere;
* ``counts``, ``monthly_summary``, ``moving_average``  what that changed in the gold tables.

A batch appends to the logs in this order, each entry computed from those
before it.  A batch that was stopped is simply applied again: finished entries
stay, the others are made up.  Only places and days that the batch can touch are
looked at, and the daily table is what all changes together leave.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline import schemas
from thermoline.functions import documents as docs
from thermoline.operators import clean, partials
from thermoline.operators.changes import daily_changes, document_spans, table_after
from thermoline.plans.refresh import GOLD_TABLES
from thermoline.sources.tables import Warehouse, checkpointed
from thermoline.sources.versions import BatchLog

LOGS = {
    "landings": "source_name string, snapshot_date date, fetched_at timestamp_ntz, payload_id long, batch_no long",
    "readings": "source_name string, snapshot_date date, fetched_at timestamp_ntz, payload_id long, pos int,"
    " location string, day string, temp_max double, temp_min double",
    "withdrawn": "batch_no long",
    "changes": "batch_no long, location string, obs_date timestamp_ntz, change string, temp_max double,"
    " temp_min double, old_max double, old_min double, ingested_at timestamp_ntz",
    "counts": partials.COUNTS,
    "monthly_summary": "location string, month timestamp_ntz, avg_max double, avg_min double, abs_max double, abs_min double",
    "moving_average": "location string, obs_date timestamp_ntz, temp_max double, moving_avg_7 double",
}
#: Room between the numbers of a stream's batches, for withdrawals and batches from elsewhere.
STEP = 1 << 20


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values are among ``keys``, nulls equal to each other."""
    named = keys.toDF(*[f"_{c}" for c in keys.columns]).distinct()
    same = [rows[c].eqNullSafe(named[f"_{c}"]) for c in keys.columns]
    return rows.join(named, same, "left_semi")


class IncrementalRefresh:
    """``run_ts`` is the time written to changed rows; ``gold`` tells whether to keep the gold tables too."""

    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime | None = None, gold: bool = True):
        self.spark = spark
        self.run_ts = run_ts
        self.gold = gold
        self.logs = {name: BatchLog(spark, f"{root.rstrip('/')}/{name}", schema) for name, schema in LOGS.items()}
        self.warehouse = Warehouse(spark, f"{root.rstrip('/')}/tables", register=False)

    # ---- what the logs hold ------------------------------------------------------------------

    def silver(self) -> DataFrame:
        """The current silver daily table."""
        return table_after(self.logs["changes"].read()).select(*schemas.DAILY_COLUMNS)

    def feed(self) -> DataFrame:
        """Every change of the daily table so far, by batch."""
        return self.logs["changes"].read().drop("batch")

    def gold_table(self, name: str) -> DataFrame:
        """A gold table as it stands."""
        if name == "range_stats":
            return self.warehouse.read("gold", name)
        key = ["location", "month" if name == "monthly_summary" else "obs_date"]
        values = [c for c in self.logs[name].schema.names if c not in key]
        last = F.max_by(F.struct(*values), "batch").alias("last")
        # A row that lost its days was stored without values.
        return self.logs[name].read().groupBy(*key).agg(last).select(*key, "last.*").where(F.col(values[-1]).isNotNull())

    def gold_counts(self) -> DataFrame:
        counts = [self.gold_table(name).select(F.lit(name).alias("table_name")) for name in GOLD_TABLES]
        return counts[0].union(counts[1]).union(counts[2]).groupBy("table_name").agg(F.count("*").alias("row_count"))

    # ---- one batch ---------------------------------------------------------------------------

    def apply(self, landings: DataFrame, batch_id: int | None = None) -> None:
        """Process landings that arrived together, or in the arrival batches that their ``batch_no`` names.

        Without a ``batch_id`` they are the next batch; one that was processed before changes nothing.
        """
        number = self.logs["changes"].last() + 1 if batch_id is None else (batch_id + 1) * STEP
        if "batch_no" not in landings.columns:
            landings = landings.withColumn("batch_no", F.lit(number).cast("long"))
        self.logs["landings"].append(landings, number)
        read = clean.flatten_daily(landings, keep=("snapshot_date", "fetched_at", "payload_id"))
        self.logs["readings"].append(clean.complete_readings(read), number)
        arrived = self.logs["landings"].batch(number)
        first = arrived.agg(F.min("batch_no")).first()[0]
        changes = daily_changes(self._candidates(arrived, number)).where(F.col("batch_no") >= F.lit(first))
        self._publish(changes, number)

    def withdraw(self, batch_no: int) -> DataFrame:
        """Take an arrival batch back out, as if it had never landed; return the daily rows that this changed.

        Documents that its landings had replaced count again.  Withdrawing a
        batch again, after a stop too, has the same outcome.  Without landings of
        that number nothing changes.
        """
        landings, withdrawn = self.logs["landings"].read().where(F.col("batch_no") == batch_no), self.logs["withdrawn"]
        if landings.isEmpty():
            return self.feed().limit(0)
        before = withdrawn.read().where(F.col("batch_no") == batch_no).agg(F.min("batch")).first()[0]
        number = self.logs["changes"].last() + 1 if before is None else before
        withdrawn.append(self.spark.createDataFrame([(batch_no,)], "batch_no long"), number)
        current = self._candidates(landings, number).where("until IS NULL").withColumn("since", F.lit(number))
        new = daily_changes(current)
        # The days that the batch touched, as they were before and are now.
        key = ["location", "obs_date"]
        touched = _among(self.logs["readings"].read(), landings.select("source_name")).select("location", "day")
        days = touched.select("location", docs.to_day(F.col("day")).alias("obs_date"))
        old = table_after(self.logs["changes"].read().where(F.col("batch") < number))
        old = _among(old, days).select(*key, F.col("temp_max").alias("was_max"), F.col("temp_min").alias("was_min"))
        now = new.select(*[F.col(c).alias(f"_{c}") for c in (*key, "temp_max", "temp_min")])
        both = old.join(now, [old[c].eqNullSafe(now[f"_{c}"]) for c in key], "full")
        change = F.expr(
            """CASE WHEN was_max IS NULL THEN 'insert' WHEN _temp_max IS NULL THEN 'delete'
                    WHEN was_max <> _temp_max OR was_min <> _temp_min THEN 'update' END"""
        )
        changes = both.withColumn("change", change).where("change IS NOT NULL")
        changes = changes.select(
            F.lit(number).cast("long").alias("batch_no"),
            *[F.coalesce(c, f"_{c}").alias(c) for c in key],
            "change",
            F.coalesce("_temp_max", "was_max").alias("temp_max"),
            F.coalesce("_temp_min", "was_min").alias("temp_min"),
            F.col("was_max").alias("old_max"),
            F.col("was_min").alias("old_min"),
        )
        self._publish(changes, number)
        return self.logs["changes"].batch(number).drop("batch")

    def _candidates(self, arrived: DataFrame, number: int) -> DataFrame:
        """All readings, with their documents' spans, of the days that documents with the arrived names have."""
        readings, landings = self.logs["readings"].read(), self.logs["landings"].read()
        if self.logs["changes"].last() >= 0:
            # File names carry their run date, so older and newer entries need not be opened.
            dates = arrived.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
            named = readings.where(F.col("snapshot_date").between(*[F.lit(d) for d in dates]))
            days = checkpointed(_among(named, arrived.select("source_name")).select("location", "day").distinct())
            readings = _among(readings, days)
        taken_out = self.logs["withdrawn"].read().where(F.col("batch") <= number).select("batch_no")
        spans = document_spans(landings.join(taken_out, "batch_no", "left_anti"))
        return readings.join(spans, ["source_name", "fetched_at", "payload_id"])

    def _publish(self, changes: DataFrame, number: int) -> None:
        """Append changes of the daily table, and what follows from them, to the logs."""
        log = self.logs["changes"]
        log.append(changes.withColumn("ingested_at", clean.run_timestamp(self.run_ts)), number)
        if not self.gold:
            return
        changes = log.batch(number)
        self.logs["counts"].append(partials.changed_counts(changes), number)
        counts = _among(self.logs["counts"].read(), changes.select("location"))
        months = changes.select("location", partials.month_start(F.col("obs_date")).alias("month")).distinct()
        self._append_gold("monthly_summary", partials.monthly_summary(_among(counts, months)), months, number)
        silver = _among(self.silver(), changes.select("location"))
        averages = partials.changed_averages(silver, changes)
        gone = changes.groupBy("location", "obs_date").agg(F.max_by("change", "batch_no").alias("change"))
        self._append_gold("moving_average", averages, gone.where("change = 'delete'").drop("change"), number)
        ranges = partials.range_stats(counts)
        if self.warehouse.exists("gold", "range_stats"):
            stored, places = self.gold_table("range_stats"), changes.select(F.col("location").alias("_place")).distinct()
            ranges = stored.join(places, stored["location"].eqNullSafe(places["_place"]), "left_anti").unionByName(ranges)
        self.warehouse.replace(ranges.orderBy(F.col("avg_range").desc(), F.col("location").asc()), "gold", "range_stats")

    def _append_gold(self, name: str, rows: DataFrame, keys: DataFrame, number: int) -> None:
        """Append new rows, and a row without values for each of ``keys`` that has no row any more."""
        rows = checkpointed(rows)
        present = rows.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
        lost = keys.join(present, [keys[c].eqNullSafe(present[f"_{c}"]) for c in keys.columns], "left_anti")
        self.logs[name].append(rows.unionByName(lost, allowMissingColumns=True), number)

    # ---- streaming run -----------------------------------------------------------------------

    def run(self, source_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Apply every landing file under ``source_path`` not yet processed; return silver."""
        reader = self.spark.readStream.schema(schemas.PAYLOADS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source_path)
            .writeStream.foreachBatch(lambda df, bid: self.apply(df, bid))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.silver()
