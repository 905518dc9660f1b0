"""What each arrival batch changes in the daily table.

A landing is its file name's document from the batch in which it arrives until a
later landing of the same name replaces it.  A day of a place can therefore get
another winner only in batches that begin or end such a span, and all changes
of a long backlog come out of one pass instead of one run for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions import documents as docs

#: What decides between readings of one place and day; see ``clean.dedup_readings``.
ORDER = ["source_name", "pos", "temp_max", "temp_min"]
LANDING = ["source_name", "fetched_at", "payload_id"]


def document_spans(landings: DataFrame) -> DataFrame:
    """``source_name, fetched_at, payload_id, since, until``: the batches in which each landing is the document.

    ``landings`` has ``batch_no`` beside the landing's own columns.  ``until`` is
    the first batch in which the landing no longer counts, null for current
    documents.  A landing that never counts is left out, and copies count once.
    """
    newest = F.max(F.struct("fetched_at", "payload_id")).alias("own")
    arrived = landings.groupBy("source_name", "batch_no").agg(newest)
    in_order = Window.partitionBy("source_name").orderBy("batch_no")
    earlier = F.max("own").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    counting = arrived.withColumn("earlier", earlier).where("earlier IS NULL OR own > earlier")
    until = F.lead("batch_no").over(in_order).alias("until")
    return counting.select("source_name", "own.*", F.col("batch_no").alias("since"), until)


def daily_changes(readings: DataFrame) -> DataFrame:
    """``batch_no, location, obs_date, change, temp_max, temp_min, old_max, old_min`` from complete readings.

    ``readings`` carry the span of their document.  ``change`` is ``insert``,
    ``delete`` or ``update``; a new winner with equal measures is no change.
    Repeated readings change nothing.  A place's null days are one day.
    """
    key = ["location", "day"]
    # Readings of one span compete before the shuffle; few spans are left for a day.
    spans = readings.groupBy(*key, "since", "until").agg(F.min(F.struct(*ORDER)).alias("winner"))
    spans = spans.groupBy(*key).agg(F.collect_list(F.struct("since", "until", "winner")).alias("spans"))
    edges = F.expr("explode(array_distinct(array_compact(concat(spans.since, spans.until))))").alias("batch_no")
    at = spans.select(*key, "spans", edges)
    winner = "array_min(transform(filter(spans, s -> s.since <= batch_no AND (s.until IS NULL OR s.until > batch_no)), s -> s.winner))"
    states = at.select(*key, "batch_no", F.expr(winner).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*key).orderBy("batch_no"))
    change = F.expr(
        """CASE WHEN now IS NULL AND before IS NOT NULL THEN 'delete'
                WHEN now IS NOT NULL AND before IS NULL THEN 'insert'
                WHEN now.temp_max <> before.temp_max OR now.temp_min <> before.temp_min THEN 'update' END"""
    )
    return (
        states.withColumn("before", before)
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(
            "batch_no",
            "location",
            docs.to_day(F.col("day")).alias("obs_date"),
            "change",
            F.coalesce("now.temp_max", "before.temp_max").alias("temp_max"),
            F.coalesce("now.temp_min", "before.temp_min").alias("temp_min"),
            F.col("before.temp_max").alias("old_max"),
            F.col("before.temp_min").alias("old_min"),
        )
    )


def table_after(changes: DataFrame, order: str = "batch") -> DataFrame:
    """The daily rows that all changes together leave; ``order`` names the column that orders them."""
    last = F.max_by(F.struct("change", "temp_max", "temp_min", "ingested_at"), F.struct(order, "batch_no")).alias("last")
    rows = changes.groupBy("location", "obs_date").agg(last).where("last.change <> 'delete'")
    return rows.select("location", "obs_date", "last.temp_max", "last.temp_min", "last.ingested_at")
