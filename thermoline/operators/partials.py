"""Gold statistics kept from counts that can be added to and taken from.

For each place and month it is counted how many days have each maximum and each
minimum, and for each place how many have each daily range.  A changed day takes
its old values out and puts its new ones in.  Means, highest and lowest values
follow from the counts, so a place's history is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import difference, exact_mean_over, round_half_up, weighted_mean
from thermoline.operators.metrics import month_start

COUNTS = "location string, month timestamp_ntz, measure string, value double, n long"


def _counts(temp_max: str, temp_min: str, n: int) -> list[F.Column]:
    exactly, plain = difference(temp_max, temp_min)
    month, never = month_start(F.col("obs_date")), F.lit(None).cast("timestamp_ntz")
    values = {
        "max": (month, F.col(temp_max)),
        "min": (month, F.col(temp_min)),
        # Ranges are kept for the whole of a place's history.
        "range": (never, F.coalesce(exactly.cast("double"), plain)),
    }
    return [
        F.struct(m.alias("month"), F.lit(name).alias("measure"), value.alias("value"), F.lit(n).cast("long").alias("n"))
        for name, (m, value) in values.items()
    ]


def changed_counts(changes: DataFrame) -> DataFrame:
    """What changed days add to the counts of each value, negative where more days lose it."""
    new = F.when(F.col("change") != "delete", F.array(*_counts("temp_max", "temp_min", 1)))
    old = F.when(F.col("change") != "insert", F.array(*_counts("old_max", "old_min", -1)))
    none = F.array().cast("array<struct<month: timestamp_ntz, measure: string, value: double, n: bigint>>")
    parts = changes.select("location", F.explode(F.concat(F.coalesce(new, none), F.coalesce(old, none))).alias("part"))
    keys = ["location", "month", "measure", "value"]
    return parts.select("location", "part.*").groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")


def _present(counts: DataFrame) -> DataFrame:
    """The values that some day has, from all additions to their counts."""
    keys = ["location", "month", "measure", "value"]
    return counts.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")


def monthly_summary(counts: DataFrame) -> DataFrame:
    """As :func:`metrics.monthly_summary`, from the counts of maxima and minima."""

    def only(name: str, column: str) -> F.Column:
        return F.when(F.col("measure") == name, F.col(column))

    return (
        _present(counts.where("measure <> 'range'"))
        .groupBy("location", "month")
        .agg(
            weighted_mean(only("max", "value"), only("max", "n")).alias("avg_max"),
            weighted_mean(only("min", "value"), only("min", "n")).alias("avg_min"),
            round_half_up(F.max(only("max", "value"))).alias("abs_max"),
            round_half_up(F.min(only("min", "value"))).alias("abs_min"),
        )
    )


def range_stats(counts: DataFrame) -> DataFrame:
    """As :func:`metrics.range_stats`, from the counts of daily ranges, in no order."""
    return (
        _present(counts.where("measure = 'range'"))
        .groupBy("location")
        .agg(
            weighted_mean(F.col("value"), F.col("n")).alias("avg_range"),
            round_half_up(F.max("value")).alias("max_range"),
            round_half_up(F.min("value")).alias("min_range"),
        )
    )


def changed_averages(silver: DataFrame, changes: DataFrame, rows: int = 7) -> DataFrame:
    """Moving averages of the changed days and of the ``rows - 1`` rows after each, at least.

    ``silver`` holds the rows of the changed places after the changes.
    """
    in_order = Window.partitionBy("location").orderBy(F.col("obs_date").asc_nulls_last())
    marks = changes.groupBy("location", "obs_date").agg(F.max_by(F.col("change") == "delete", "batch_no").alias("gone"))
    same = silver["location"].eqNullSafe(marks["location"]) & silver["obs_date"].eqNullSafe(marks["obs_date"])
    kept = silver.join(marks, same, "left").select(
        silver["location"], silver["obs_date"], "temp_max", F.lit(1).alias("row"), marks["gone"].isNotNull().alias("marked")
    )
    gone = marks.where("gone").selectExpr("location", "obs_date", "CAST(NULL AS double) AS temp_max", "0 AS row", "true AS marked")
    numbered = kept.unionByName(gone).withColumn("number", F.sum("row").over(in_order))
    # A removed day has no row of its own, but the rows after it had it in their frames.
    last = F.max(F.when(F.col("marked"), F.col("number"))).over(in_order)
    near = numbered.withColumn("near", F.col("number") - last < rows).where("row = 1")
    average = exact_mean_over("temp_max", in_order.rowsBetween(-(rows - 1), Window.currentRow))
    return near.withColumn("moving_avg_7", average).where("near").select("location", "obs_date", "temp_max", "moving_avg_7")
