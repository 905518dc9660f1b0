"""Reports over the gold tables, each served in a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import exact_mean


def most_volatile(range_stats: DataFrame) -> DataFrame:
    """The one place with the greatest rounded mean range; ties go to the
    location first in binary order.  No rows when the input is empty.

    ``orderBy().limit(1)`` runs as a per-partition top-1 and a final merge.
    """
    return range_stats.orderBy(F.col("avg_range").desc(), F.col("location").asc()).limit(1)


def location_summary(monthly: DataFrame) -> DataFrame:
    """Per location: unweighted mean of the (already rounded) monthly means,
    and the overall highest and lowest values.

    Every month weighs the same whatever its number of days, including a
    null-month group.  Served in descending ``avg_max``, ties by location.
    """
    return (
        monthly.groupBy("location")
        .agg(
            exact_mean("avg_max").alias("avg_max"),
            exact_mean("avg_min").alias("avg_min"),
            F.max("abs_max").alias("highest"),
            F.min("abs_min").alias("lowest"),
        )
        .orderBy(F.col("avg_max").desc(), F.col("location").asc())
    )


def latest_trend(moving: DataFrame) -> DataFrame:
    """Moving-average rows on the single latest day of the whole table.

    A place whose data ends earlier is absent.  The latest day is an
    uncorrelated scalar subquery, evaluated once.  Served warmest first.
    """
    latest = moving.select(F.max("obs_date")).scalar()
    return (
        moving.where(F.col("obs_date") == latest)
        .select("location", "obs_date", "temp_max", "moving_avg_7")
        .orderBy(F.col("moving_avg_7").desc(), F.col("location").asc())
    )


def latest_per_location(moving: DataFrame) -> DataFrame:
    """Each place's own most recent moving-average row, warmest first."""
    w = Window.partitionBy("location").orderBy(F.col("obs_date").desc())
    return (
        moving.where(F.col("obs_date").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("location", "obs_date", "temp_max", "moving_avg_7")
        .orderBy(F.col("moving_avg_7").desc(), F.col("location").asc())
    )


def warmest_locations_monthly(monthly: DataFrame, top: int = 3) -> DataFrame:
    """Per month, the places ranked ``top`` or better by mean maximum.

    rank = 1 + number of places with a strictly greater ``avg_max`` that
    month, so ties share a rank and may give more than ``top`` rows.  A
    ``rank() <= top`` filter is pushed below the shuffle as a per-partition
    group limit, so each month's partition only receives candidates.
    """
    w = Window.partitionBy("month").orderBy(F.col("avg_max").desc())
    return (
        monthly.where(F.col("month").isNotNull())
        .select("month", "location", "avg_max", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .orderBy("month", "rank", "location")
    )
