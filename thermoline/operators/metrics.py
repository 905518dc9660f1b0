"""Gold metrics over the silver daily table.

All statistics are exact decimal means or extremes rounded to one decimal with
halves away from zero (see ``thermoline.functions.numeric``).  Ranges are
computed in decimal too, so ``30.5 - 19.4`` is exactly ``11.1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import (
    difference,
    exact_mean,
    exact_mean_over,
    mean_of,
    round_half_up,
    rounded_difference,
)


def month_start(obs_date) -> F.Column:
    """First day of the calendar month at midnight, without zone.

    ``trunc`` works on the date, so the result never depends on the session
    time zone (``date_trunc`` would return a zoned timestamp).
    """
    return F.trunc(obs_date, "month").cast("timestamp_ntz")


def daily_range(silver: DataFrame) -> DataFrame:
    """Each silver row's range, rounded to one decimal; may be negative."""
    return silver.select("location", "obs_date", rounded_difference("temp_max", "temp_min").alias("daily_range"))


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Per (location, month): mean max, mean min, highest max, lowest min.

    Rows with a null day form one group per location with a null month.
    Rows are served ascending by location and month.
    """
    return (
        silver.groupBy("location", month_start(F.col("obs_date")).alias("month"))
        .agg(
            exact_mean("temp_max").alias("avg_max"),
            exact_mean("temp_min").alias("avg_min"),
            round_half_up(F.max("temp_max")).alias("abs_max"),
            round_half_up(F.min("temp_min")).alias("abs_min"),
        )
        .orderBy("location", "month")
    )


def range_stats(silver: DataFrame) -> DataFrame:
    """Per location: mean, largest and smallest daily range, to one decimal.

    Served in descending (rounded) mean range, ties by location ascending.
    """
    ranges = difference("temp_max", "temp_min")
    daily = rounded_difference("temp_max", "temp_min")
    return (
        silver.groupBy("location")
        .agg(
            mean_of(*ranges).alias("avg_range"),
            F.max(daily).alias("max_range"),
            F.min(daily).alias("min_range"),
        )
        .orderBy(F.col("avg_range").desc(), F.col("location").asc())
    )


def moving_average(silver: DataFrame, rows: int = 7) -> DataFrame:
    """Per location in day order, the mean maximum over this row and up to
    ``rows - 1`` rows before it, to one decimal.

    The frame counts rows, not calendar days.  Rows with a null day come last.
    The window is partitioned by location; a location holds at most one row
    per calendar day, so a partition never exceeds the length of its history.
    Rows are range-partitioned by location once: that satisfies both the
    window (all rows of a place together) and the served order (location,
    then day), so the rows cross the network a single time.
    """
    day = F.col("obs_date").asc_nulls_last()
    w = Window.partitionBy("location").orderBy(day).rowsBetween(-(rows - 1), Window.currentRow)
    return (
        silver.repartitionByRange("location")
        .select("location", "obs_date", "temp_max", exact_mean_over("temp_max", w).alias("moving_avg_7"))
        .orderBy("location", day)
    )


def newest_rows(silver: DataFrame, rows: int = 7) -> DataFrame:
    """Each place's last ``rows`` dated rows, all that the average on its newest day needs."""
    newest_first = Window.partitionBy("location").orderBy(F.col("obs_date").desc())
    ranked = silver.where("obs_date IS NOT NULL").withColumn("rank", F.row_number().over(newest_first))
    return ranked.where(F.col("rank") <= rows).drop("rank")
