"""How snapshots of the same place and day disagree, and how good forecasts were.

Each response covers 30 past days and 7 forecast days, so one place-day is
reported by many snapshots.  These operators work on complete readings
(``complete_readings`` of the documents) with the document's snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.numeric import exact, round_decimal


def reading_revisions(readings: DataFrame) -> DataFrame:
    """Per (location, day): documents reporting it, distinct maxima reported,
    and the spread between the greatest and least maximum."""
    dated = readings.where(F.col("day").isNotNull())
    return dated.groupBy("location", "day").agg(
        F.count_distinct("source_name").alias("n_docs"),
        F.count_distinct("temp_max").alias("n_values"),
        round_decimal(exact(F.max("temp_max")) - exact(F.min("temp_max"))).alias("spread_max"),
    )


def forecast_error(readings: DataFrame, digits: int = 2) -> DataFrame:
    """Per (location, lead time in days): pairs and mean absolute error of
    forecast maxima against the value observed later.

    A forecast is a reading for a day on or after its document's snapshot
    date.  Its truth is the reading for the same place and day from documents
    whose snapshot date is after that day: the greatest ``source_name``, then
    the lowest position.  Readings need a ``snapshot_date`` column.
    """
    day = F.to_date("day")
    dated = readings.where(F.col("day").isNotNull()).select(
        "location", "day", day.alias("d"), "snapshot_date", "source_name", "pos", "temp_max"
    )
    forecasts = dated.where(F.col("d") >= F.col("snapshot_date")).select(
        "location", "day", F.datediff("d", "snapshot_date").cast("int").alias("lead"), "temp_max"
    )
    truth = (
        dated.where(F.col("snapshot_date") > F.col("d"))
        .groupBy("location", "day")
        .agg(F.max(F.struct("source_name", (-F.col("pos")).alias("neg_pos"), "temp_max")).alias("_t"))
        .select("location", "day", F.col("_t.temp_max").alias("truth"))
    )
    err = F.abs(exact("temp_max") - exact("truth"))
    return (
        forecasts.join(truth, ["location", "day"])
        .groupBy("location", "lead")
        .agg(F.count(F.lit(1)).alias("n"), round_decimal(F.sum(err) / F.count(err), digits).alias("mae"))
    )


def heat_warnings(readings: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Days of a place for which forecasts warned of heat, or should have.

    A document warns of a day if its forecast for it reaches ``threshold``.
    Forecasts and what was observed later are those of :func:`forecast_error`.
    A day without any forecast is left out, however hot it was.
    """
    day = F.to_date("day").alias("day")
    dated = readings.where("day IS NOT NULL").select("location", day, "snapshot_date", "source_name", "pos", "temp_max")
    ahead = F.col("day") >= F.col("snapshot_date")
    # A document can list a day twice; it still is one document.
    by_document = dated.groupBy("location", "day", "source_name").agg(
        F.max(ahead).alias("forecast"),
        F.min(F.when(ahead & (F.col("temp_max") >= threshold), F.col("snapshot_date"))).alias("warned"),
        F.max(F.when(~ahead, F.struct("source_name", -F.col("pos"), "temp_max"))).alias("seen"),
    )
    days = by_document.groupBy("location", "day").agg(
        F.min("warned").alias("first_warned"),
        F.count("warned").alias("warnings"),
        F.max("seen")["temp_max"].alias("observed_max"),
        F.max("forecast").alias("forecast"),
    )
    hot, warned = F.col("observed_max") >= threshold, F.col("warnings") > 0
    outcome = F.when(~warned, "missed").when(F.col("observed_max").isNull(), "open").when(hot, "hit").otherwise("false_alarm")
    lead = F.datediff("day", "first_warned").alias("lead_days")
    return days.where(F.col("forecast") & (warned | hot)).select(
        "location", "day", "first_warned", lead, "warnings", "observed_max", outcome.alias("outcome")
    )
