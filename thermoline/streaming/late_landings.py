"""Streaming count of landings per snapshot date with an event-time watermark.

The event time of a landing is its snapshot (run) date.  The watermark trails
the greatest snapshot date seen by ``delay``.  Spark closes a day (releases
its state) at the end of the first micro-batch whose watermark passes it, and
from the next micro-batch on drops landings for closed days instead of
reopening them.  Counts are emitted in update mode and appended to a log, where
the newest count of a snapshot date is the one that holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline import schemas
from thermoline.sources.versions import BatchLog


def landing_counts(landings: DataFrame, delay: str = "3 days") -> DataFrame:
    event = F.col("snapshot_date").cast("timestamp")
    return (
        landings.select(event.alias("event_time"))
        .withWatermark("event_time", delay)
        .groupBy("event_time")
        .agg(F.count(F.lit(1)).alias("landings"))
    )


def run(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    delay: str = "3 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count landings per snapshot date over the files under ``source_path``
    (processed in file order); return ``(snapshot_date, landings)``."""
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = landing_counts(reader.parquet(source_path), delay).select(
        F.to_date("event_time").alias("snapshot_date"),
        "landings",
    )
    log = BatchLog(spark, table_path, "snapshot_date date, landings long")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.append(batch, batch_id) and None)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.read().groupBy("snapshot_date").agg(F.max_by("landings", "batch").alias("landings"))
