"""Merging and comparing daily tables: older stored history against a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.numeric import exact_sum, round_decimal

KEYS = ["location", "obs_date"]


def latest_history(history: DataFrame, require_measures: bool = True) -> DataFrame:
    """One row per (location, obs_date) of a stored daily table: the latest
    ``ingested_at``, then the greater maximum, then the greater minimum.

    Rows without a place or day are dropped; with ``require_measures`` rows
    whose measures are null or NaN are dropped too.
    """
    rows = history.where(F.col("location").isNotNull() & F.col("obs_date").isNotNull())
    if require_measures:
        rows = rows.where(
            F.col("temp_max").isNotNull()
            & ~F.isnan("temp_max")
            & F.col("temp_min").isNotNull()
            & ~F.isnan("temp_min")
        )
    best = F.max(F.struct("ingested_at", "temp_max", "temp_min"))
    return rows.groupBy(*KEYS).agg(best.alias("_b")).select(
        *KEYS, F.col("_b.temp_max").alias("temp_max"), F.col("_b.temp_min").alias("temp_min")
    )


def history_merge(new: DataFrame, history: DataFrame) -> DataFrame:
    """Rebuilt rows plus older stored rows for place-days the rebuild lacks.

    ``new`` must hold dated rows.  Names compare exactly.  ``origin`` tells
    which side each row came from.
    """
    fresh = new.select(*KEYS, "temp_max", "temp_min", F.lit("new").alias("origin"))
    old = latest_history(history).join(new.select(*KEYS), KEYS, "left_anti")
    return fresh.unionByName(old.select(*KEYS, "temp_max", "temp_min", F.lit("old").alias("origin")))


def _folded(name: str) -> Column:
    return F.lower(F.trim(name))


def _within_bounds() -> Column:
    """Whether both measures can be daily air temperatures of a catalogue place."""
    return (F.col("temp_max") > -10) & (F.col("temp_max") < 50) & (F.col("temp_min") > -10)


def judged_history(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored daily rows with their catalogue ``place``, measures put right and
    the ``reason`` why a row is unusable (null for usable ones).

    A name means the place that it equals, else the only one that it equals
    apart from case and outer spaces.  A maximum below the minimum is exchanged
    with it.
    """
    names = locations.groupBy(_folded("location").alias("_name")).agg(F.collect_set("location").alias("_places"))
    place = F.when(F.array_contains("_places", F.col("location")), F.col("location")).when(
        F.size("_places") == 1, F.get("_places", F.lit(0))
    )
    swapped = F.col("temp_max") < F.col("temp_min")
    rows = history.withColumn("_name", _folded("location")).join(names, "_name", "left").select(
        place.alias("place"),
        "location",
        "obs_date",
        F.when(swapped, F.col("temp_min")).otherwise(F.col("temp_max")).alias("temp_max"),
        F.when(swapped, F.col("temp_max")).otherwise(F.col("temp_min")).alias("temp_min"),
        "ingested_at",
    )
    missing = [F.col(c).isNull() | F.isnan(c) for c in ("temp_max", "temp_min")]
    reason = (
        F.when(F.col("place").isNull(), "unknown_place")
        .when(F.col("obs_date").isNull(), "no_day")
        .when(missing[0] | missing[1], "missing_measure")
        .when(~_within_bounds(), "out_of_bounds")
    )
    return rows.withColumn("reason", reason)


def repaired_history(judged: DataFrame) -> DataFrame:
    """One usable row per place and day: the latest ``ingested_at``, then the
    greater maximum, then the greater minimum."""
    best = F.max(F.struct("ingested_at", "temp_max", "temp_min")).alias("_b")
    usable = judged.where(F.col("reason").isNull())
    return usable.groupBy(F.col("place").alias("location"), "obs_date").agg(best).select(
        *KEYS, "_b.temp_max", "_b.temp_min", "_b.ingested_at"
    )


def monthly_departures(daily: DataFrame, repaired: DataFrame) -> DataFrame:
    """How far each month's mean measures lie from the place's normal for that
    month of the year, taken from repaired history.  Months without a normal are
    absent.  Both means stay exact until their difference is rounded."""
    usable = daily.where(F.col("obs_date").isNotNull() & _within_bounds())
    months = usable.groupBy("location", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"), exact_sum("temp_max").alias("max_sum"), exact_sum("temp_min").alias("min_sum")
    )
    normals = repaired.groupBy("location", F.month("obs_date").alias("_of_year")).agg(
        F.count("*").alias("normal_days"),
        exact_sum("temp_max").alias("max_normal"),
        exact_sum("temp_min").alias("min_normal"),
    )

    def departure(measure: str) -> Column:
        total, normal = (F.col(f"{measure}_{c}").cast("decimal(20,9)") for c in ("sum", "normal"))
        n, of = (F.col(c).cast("decimal(9,0)") for c in ("n_days", "normal_days"))
        return round_decimal((total * of - normal * n) / (n * of)).alias(f"{measure}_departure")

    return months.withColumn("_of_year", F.month("month")).join(normals, ["location", "_of_year"]).select(
        "location", "month", "n_days", "normal_days", departure("max"), departure("min")
    )


def silver_diff(new: DataFrame, history: DataFrame) -> DataFrame:
    """Place-days a rebuild adds, removes or changes relative to stored history.

    Unchanged keys are absent.  Null equals null and NaN equals NaN when
    comparing measures.
    """
    old = latest_history(history, require_measures=False).select(
        *KEYS, F.col("temp_max").alias("old_max"), F.col("temp_min").alias("old_min"), F.lit(True).alias("_o")
    )
    cur = new.select(
        *KEYS, F.col("temp_max").alias("new_max"), F.col("temp_min").alias("new_min"), F.lit(True).alias("_n")
    )
    joined = old.join(cur, KEYS, "full_outer")
    status = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(
            ~(F.col("old_max").eqNullSafe(F.col("new_max")) & F.col("old_min").eqNullSafe(F.col("new_min"))),
            F.lit("changed"),
        )
    )
    return joined.select(*KEYS, status.alias("status"), "old_max", "old_min", "new_max", "new_min").where(
        F.col("status").isNotNull()
    )
