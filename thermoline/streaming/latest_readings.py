"""Streaming upsert of the newest reading per place and day.

Landings arrive as payload rows in files, in any order and any batching, and
exact copies may arrive twice.  Each landing is flattened and only complete
readings with a day count.  Per (location, day) the reading of the landing with
the greatest ``fetched_at``, then ``payload_id``, then the lowest position stays:
a ``max`` of a struct, which is commutative and idempotent, so the result never
depends on arrival order or batch boundaries.  Each micro-batch appends its own
winners to a log, and the table is what wins among them, so the stream holds no
state and a batch that is processed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline import schemas
from thermoline.functions import documents as docs
from thermoline.operators import clean
from thermoline.sources.versions import BatchLog

KEYS = ["location", "day"]


#: What decides between readings of one place and day, and the measures.
ORDERED = ["fetched_at", "payload_id", "neg_pos", "temp_max", "temp_min"]
ROWS = "location string, day string, fetched_at timestamp_ntz, payload_id long, neg_pos int, temp_max double, temp_min double"


def landed_readings(landings: DataFrame) -> DataFrame:
    """The complete, dated readings of landings as rows of the table."""
    readings = clean.complete_readings(clean.flatten_daily(landings, keep=("payload_id", "fetched_at")))
    return readings.where(F.col("day").isNotNull()).select(
        *KEYS,
        "fetched_at",
        "payload_id",
        (-F.col("pos")).alias("neg_pos"),
        "temp_max",
        "temp_min",
    )


def newest(readings: DataFrame) -> DataFrame:
    """Per (location, day) the winning row."""
    best = F.max(F.struct(*ORDERED)).alias("_w")
    return readings.groupBy(*KEYS).agg(best).select(*KEYS, "_w.*")


def run(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landing file under ``source_path`` that the checkpoint has
    not seen, adding to the log in ``table_path``; return the table as
    ``(location, obs_date, temp_max, temp_min, payload_id)``.

    A stopped run restarts from ``checkpoint_path`` without loss or double
    counting.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        BatchLog(batch.sparkSession, table_path, ROWS).append(newest(landed_readings(batch)), batch_id)

    query = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    t = newest(BatchLog(spark, table_path, ROWS).read())
    return t.select("location", docs.to_day(F.col("day")).alias("obs_date"), "temp_max", "temp_min", "payload_id")
