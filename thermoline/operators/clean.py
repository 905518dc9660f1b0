"""Bronze documents to the silver daily table.

The chain is: flatten each document's parallel arrays into readings, drop
incomplete readings, keep one reading per place and day, stamp the run time.
Dropping comes before deduplication, so an incomplete reading never hides a
complete one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions import documents as docs

READING_COLUMNS = ["source_name", "pos", "location", "day", "temp_max", "temp_min"]


def _guarded(value: Column, defect: Column, name: Column) -> Column:
    """``value`` for a usable document, else a job failure naming the file and the defect.

    A document with a null place name is let through (its readings carry a
    null location); every other defect fails the run.  The guard sits inside
    the projection rather than in a filter, so the optimizer cannot push it
    below the parse and evaluate the parse twice.
    """
    return F.when(defect == "ok", value).otherwise(
        F.raise_error(F.concat(F.lit("malformed document "), F.coalesce(name, F.lit("?")), F.lit(": "), defect))
    )


def flatten_daily(documents: DataFrame, body: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per array position of each document.

    Columns: ``source_name``, ``pos`` (0-based), ``location`` (the document's
    place name), ``day`` (text, null kept), ``temp_max`` and ``temp_min``
    (doubles from numbers or numeric text, null kept), plus any ``keep``
    columns of the document.  Nothing is dropped or deduplicated; empty arrays
    give no rows.  A malformed document fails the job.
    """
    parsed = docs.inspect(documents, body, keep=("source_name", *keep))
    zipped = _guarded(F.arrays_zip("times", "maxs", "mins"), F.col("defect"), F.col("source_name"))
    exploded = parsed.select(
        "source_name",
        *keep,
        F.col("city").alias("location"),
        F.posexplode(zipped).alias("pos", "_r"),
    )
    return exploded.select(
        "source_name",
        F.col("pos").cast("int").alias("pos"),
        "location",
        F.col("_r.times").alias("day"),
        docs.to_measure(F.col("_r.maxs")).alias("temp_max"),
        docs.to_measure(F.col("_r.mins")).alias("temp_min"),
        *keep,
    )


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with both measures present; the day is not checked."""
    return readings.where(F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull())


def dedup_readings(readings: DataFrame, keep: str = "first", origin: tuple[str, ...] = ()) -> DataFrame:
    """One reading per (location, day).

    ``keep="first"``: the reading from the smallest ``source_name`` (binary
    order, i.e. the oldest snapshot of a place), then the lowest position.
    ``keep="latest"``: the greatest ``source_name``, then the lowest position.
    All null days of one location form one key.  Columns named in ``origin``
    decide between equal source names, and are kept.

    A grouped ``min``/``max`` of a struct is used rather than a window: it is a
    plain aggregation with a map-side partial step, so the many overlapping
    snapshots of the same day are reduced before the shuffle.
    """
    if keep == "first":
        order = F.struct("source_name", *origin, "pos", "temp_max", "temp_min")
        best = F.min(order)
    elif keep == "latest":
        order = F.struct("source_name", *origin, (-F.col("pos")).alias("neg_pos"), "temp_max", "temp_min", "pos")
        best = F.max(order)
    else:
        raise ValueError(f"keep must be 'first' or 'latest', not {keep!r}")
    return readings.groupBy("location", "day").agg(best.alias("_w")).select(
        "location",
        "day",
        F.col("_w.temp_max").alias("temp_max"),
        F.col("_w.temp_min").alias("temp_min"),
        F.col("_w.source_name").alias("source_name"),
        F.col("_w.pos").alias("pos"),
        *[F.col("_w")[c].alias(c) for c in origin],
    )


def run_timestamp(run_ts: dt.datetime | None) -> Column:
    """The run time as a zone-less timestamp literal (the session clock when None).

    A text literal is cast so the value never shifts with the session or
    process time zone.
    """
    if run_ts is None:
        return F.localtimestamp()
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp(deduped: DataFrame, run_ts: dt.datetime | None = None, origin: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: the day at midnight and one ingestion time for the whole run."""
    ts = run_timestamp(run_ts)
    return deduped.select(
        "location",
        docs.to_day(F.col("day")).alias("obs_date"),
        "temp_max",
        "temp_min",
        ts.alias("ingested_at"),
        *origin,
    )


def build_silver(
    documents: DataFrame, run_ts: dt.datetime | None = None, keep: str = "first", origin: tuple[str, ...] = ()
) -> DataFrame:
    """Bronze documents to silver rows (location, obs_date, temp_max, temp_min, ingested_at, *origin)."""
    readings = complete_readings(flatten_daily(documents, keep=origin))
    return stamp(dedup_readings(readings, keep, origin), run_ts, origin)


def refresh_audit(landings: DataFrame, documents: DataFrame) -> DataFrame:
    """What became of the readings of each document: ``source_name, landings, readings`` and their fates.

    ``incomplete`` ones lack a measure and ``kept`` ones are in the daily table;
    the others lost their place and day, ``repeated`` ones to another position of
    the same document and ``outranked`` ones to another document.
    """
    readings = flatten_daily(documents)
    complete = F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()
    own = F.struct("source_name", "pos")
    best = F.min(F.when(complete, own)).over(Window.partitionBy("location", "day")).alias("best")
    fates = readings.select("source_name", complete.alias("complete"), own.alias("own"), best)
    same = F.col("best.source_name") == F.col("source_name")
    kept = F.col("best") == F.col("own")
    counts = {
        "readings": F.lit(True),
        "incomplete": ~F.col("complete"),
        "kept": F.col("complete") & kept,
        "repeated": F.col("complete") & same & ~kept,
        "outranked": F.col("complete") & ~same,
    }
    fates = fates.groupBy("source_name").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    # Retried writes of a landing are one landing.
    landed = landings.select("source_name", "payload_id").distinct().groupBy("source_name").agg(F.count("*").alias("landings"))
    return landed.join(fates, "source_name", "left").fillna(0, list(counts))
