"""Climate statistics over daily rows: normals, extremes, counts and anomalies.

Inputs are silver daily rows (``location, obs_date, temp_max, temp_min``);
unless stated, rows with a null day are expected to be filtered out first.
Per-location windows are bounded by the length of a place's history (one row
per calendar day), never by the number of landings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import VALUE_TYPE, exact, exact_mean, round_decimal


def month_date(obs_date) -> F.Column:
    """First day of the calendar month, as a date."""
    return F.trunc(obs_date, "month")


def climate_normals(daily: DataFrame) -> DataFrame:
    """Per (location, calendar month across all years): day count and exact
    mean maximum and minimum, to one decimal."""
    return daily.groupBy("location", F.month("obs_date").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        exact_mean("temp_max").alias("avg_max"),
        exact_mean("temp_min").alias("avg_min"),
    )


def yearly_extremes(daily: DataFrame) -> DataFrame:
    """Per (location, year): the hottest maximum and the coldest minimum, each
    with the earliest day reaching it."""
    hottest = F.min(F.struct((-F.col("temp_max")).alias("k"), F.col("obs_date").alias("d")))
    coldest = F.min(F.struct(F.col("temp_min").alias("k"), F.col("obs_date").alias("d")))
    return daily.groupBy("location", F.year("obs_date").alias("year")).agg(
        F.max("temp_max").alias("hottest"),
        F.to_date(hottest["d"]).alias("hottest_day"),
        F.min("temp_min").alias("coldest"),
        F.to_date(coldest["d"]).alias("coldest_day"),
    )


def frost_days(daily: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per (location, month): days with a minimum below ``threshold``, and all days."""
    return daily.groupBy("location", month_date("obs_date").alias("month")).agg(
        F.count_if(F.col("temp_min") < threshold).alias("frost_days"),
        F.count(F.lit(1)).alias("days"),
    )


def degree_days(daily: DataFrame, base: float = 18.0) -> DataFrame:
    """Per (location, month): heating and cooling degree days from the daily
    mean ``(max + min) / 2``, summed exactly and rounded to one decimal."""
    b = F.lit(Decimal(str(base))).cast(VALUE_TYPE)
    mean = (exact("temp_max") + exact("temp_min")) / F.lit(2)
    zero = F.lit(0).cast(VALUE_TYPE)
    return daily.groupBy("location", month_date("obs_date").alias("month")).agg(
        round_decimal(F.sum(F.greatest(zero, b - mean))).alias("hdd"),
        round_decimal(F.sum(F.greatest(zero, mean - b))).alias("cdd"),
        F.count(F.lit(1)).alias("days"),
    )


def temperature_anomalies(daily: DataFrame, sigmas: float = 3.0, min_rows: int = 10) -> DataFrame:
    """Days whose maximum is more than ``sigmas`` population standard
    deviations from the place's mean for that calendar month (all years).

    Climatologies with fewer than ``min_rows`` rows or zero spread are
    skipped.  The flagged day is part of its own climatology.  A window over
    (location, month of year) computes the climatology in the same pass as the
    comparison, so the rows are shuffled once.
    """
    w = Window.partitionBy("location", F.month("obs_date"))
    clim = daily.select(
        "location",
        "obs_date",
        "temp_max",
        F.avg("temp_max").over(w).alias("clim_mean"),
        F.stddev_pop("temp_max").over(w).alias("clim_sd"),
        F.count("temp_max").over(w).alias("_n"),
    )
    return clim.where(
        (F.col("_n") >= min_rows)
        & (F.col("clim_sd") > 0)
        & (F.abs(F.col("temp_max") - F.col("clim_mean")) > sigmas * F.col("clim_sd"))
    ).select(
        "location",
        "obs_date",
        "temp_max",
        "clim_mean",
        "clim_sd",
        ((F.col("temp_max") - F.col("clim_mean")) / F.col("clim_sd")).alias("z"),
    )


def approx_monthly_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (location, month): exact row count and approximate 10th, 50th and
    90th percentiles of the maximum.

    Each percentile is one of the group's values whose rank is within
    ``n / accuracy`` of the requested rank; the sketch is merged map-side, so
    a group of any size is summarised in bounded memory.
    """
    q = F.percentile_approx("temp_max", [0.1, 0.5, 0.9], accuracy)
    return (
        daily.groupBy("location", month_date("obs_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("location", "month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )
