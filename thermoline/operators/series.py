"""Calendar structure of each place's daily series: gaps, fills, streaks, records.

Inputs are silver rows with a non-null day.  Every window is partitioned by
location and ordered by day; a partition holds at most one row per calendar
day of that place's history.  Rows for missing days are generated with
``sequence`` between neighbouring observed days, so output grows with the
gaps themselves and no calendar table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import exact, round_decimal


def _by_day():
    return Window.partitionBy("location").orderBy("obs_date")


def coverage_gaps(daily: DataFrame) -> DataFrame:
    """Each maximal run of missing calendar days strictly inside a place's
    first and last day: ``gap_start``, ``gap_end`` (dates) and ``missing_days``."""
    d = F.to_date("obs_date")
    nxt = F.lead(d).over(_by_day())
    with_next = daily.select("location", d.alias("day"), nxt.alias("next_day"))
    return with_next.where(F.datediff("next_day", "day") > 1).select(
        "location",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("missing_days"),
    )


def gap_fill(daily: DataFrame) -> DataFrame:
    """One row per calendar day from each place's first to last day.

    Observed days keep their values (``filled = false``).  A missing day ``d``
    between observed days ``a < d < b`` gets ``x_a + (x_b - x_a) * (d - a) / (b - a)``
    for both measures, computed in decimal and rounded to one decimal, halves
    away from zero (``filled = true``).
    """
    w = _by_day()
    day = F.to_date("obs_date")
    base = daily.select(
        "location",
        "obs_date",
        "temp_max",
        "temp_min",
        day.alias("a"),
        F.lead(day).over(w).alias("b"),
        F.lead("temp_max").over(w).alias("next_max"),
        F.lead("temp_min").over(w).alias("next_min"),
    )
    observed = base.select("location", "obs_date", "temp_max", "temp_min", F.lit(False).alias("filled"))
    gaps = base.where(F.datediff("b", "a") > 1).select(
        "location",
        "a",
        "b",
        "temp_max",
        "temp_min",
        "next_max",
        "next_min",
        F.explode(F.sequence(F.date_add("a", 1), F.date_sub("b", 1))).alias("d"),
    )
    k = F.datediff("d", "a")
    n = F.datediff("b", "a")

    def interpolate(x0: str, x1: str):
        return round_decimal(exact(x0) + (exact(x1) - exact(x0)) * k / n)

    filled = gaps.select(
        "location",
        F.col("d").cast("timestamp_ntz").alias("obs_date"),
        interpolate("temp_max", "next_max").alias("temp_max"),
        interpolate("temp_min", "next_min").alias("temp_min"),
        F.lit(True).alias("filled"),
    )
    return observed.unionByName(filled)


def hot_streaks(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar days with ``temp_max >= threshold``
    lasting at least ``min_days``: start, end, length and peak.

    Hot days of one run share ``day - rank`` (gaps-and-islands), so a run is a
    plain group.
    """
    hot = daily.where(F.col("temp_max") >= threshold)
    day = F.to_date("obs_date")
    island = F.date_sub(day, F.row_number().over(_by_day()).cast("int"))
    runs = hot.select("location", day.alias("day"), "temp_max", island.alias("_island"))
    return (
        runs.groupBy("location", "_island")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("temp_max").alias("peak"),
        )
        .where(F.col("days") >= min_days)
        .drop("_island")
    )


def record_highs(daily: DataFrame) -> DataFrame:
    """Days whose maximum beats every earlier day of the same place; the first
    day is a record.  Equalling a record is not a record."""
    before = _by_day().rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("temp_max").over(before)
    return (
        daily.select("location", "obs_date", "temp_max", prev.alias("previous_record"))
        .where(F.col("previous_record").isNull() | (F.col("temp_max") > F.col("previous_record")))
    )


def monthly_completeness(daily: DataFrame) -> DataFrame:
    """Per place, every month from its first to its last: distinct days with a
    row and calendar days in the month (months without rows included)."""
    per_month = daily.groupBy("location", F.trunc("obs_date", "month").alias("month")).agg(
        F.count_distinct("obs_date").cast("int").alias("days_present")
    )
    w = Window.partitionBy("location").orderBy("month")
    nxt = per_month.select("location", "month", "days_present", F.lead("month").over(w).alias("_next"))
    missing = nxt.where(F.months_between("_next", "month") > 1).select(
        "location",
        F.explode(
            F.sequence(F.add_months("month", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
        F.lit(0).alias("days_present"),
    )
    months = nxt.select("location", "month", "days_present").unionByName(missing)
    return months.select("location", "month", "days_present", F.dayofmonth(F.last_day("month")).alias("days_in_month"))
