"""Bronze layer: landed responses kept as whole documents.

Each landing has a file name ``<slug>_<snapshot date>.json``.  Landing the
same name again on the same day replaces the earlier document; other days
accumulate.  Bronze is an append-only log of landings, and which document a
file name stands for is settled on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoline.sources.versions import BatchLog

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]


def slug(location) -> F.Column:
    """File-name slug of a place: lower case, spaces as underscores, accents kept."""
    return F.replace(F.lower(location), F.lit(" "), F.lit("_"))


def source_name(location, snapshot_date) -> F.Column:
    return F.concat(slug(location), F.lit("_"), F.date_format(snapshot_date, "yyyy-MM-dd"), F.lit(".json"))


def latest_landings(landings: DataFrame) -> DataFrame:
    """One document per file name: the landing with the greatest ``fetched_at``,
    ties broken by the greater ``payload_id``.

    Exact copies of a landing (retried writes) share every value and so count
    once.  ``row_number() == 1`` lets Spark keep only the per-partition winner
    before the shuffle (a partial window group limit), so reruns of a busy
    place do not all cross the network.
    """
    w = Window.partitionBy("source_name").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return landings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _log(spark: SparkSession, bronze_path: str) -> BatchLog:
    return BatchLog(spark, bronze_path, BRONZE_SCHEMA)


def land(spark: SparkSession, landings: DataFrame, bronze_path: str) -> None:
    """Add landings to bronze as one batch, without reading what it holds.

    A landing that stops half-way leaves bronze as it was.
    """
    _log(spark, bronze_path).append(landings)


def read_landings(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Every landing in bronze, earlier ones of a file name too."""
    return _log(spark, bronze_path).read().select(*BRONZE_COLUMNS)


def read_documents(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The current bronze documents: the latest landing of each file name.

    Raises when nothing has landed.
    """
    found = read_landings(spark, bronze_path)
    if found.isEmpty():
        raise FileNotFoundError(f"no bronze documents under {bronze_path}")
    return latest_landings(found)
