"""Learned models over daily rows: climate types and a next-day forecast.

Both use Spark ML estimators, which train with distributed aggregations; the
per-place feature rows are built with windows and a pivot over at most twelve
months, never by gathering a place's rows.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.numeric import exact_mean
from thermoline.operators.climate import climate_normals
from thermoline.sources.tables import checkpointed

MONTHS = list(range(1, 13))

# Readings outside this range cannot be air temperatures (e.g. the -999.0
# sentinel); they are kept out of model training and scoring.
PLAUSIBLE = (-90.0, 60.0)


def climate_clusters(
    daily: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50, plausible: tuple[float, float] = PLAUSIBLE
) -> DataFrame:
    """Group places into ``k`` climate types by k-means over their twelve
    monthly mean maxima and minima (all years).

    Days with a measure outside ``plausible`` are left out.  A month without data takes the place's mean over the months it has.
    Returns ``location, cluster, months, annual_max, annual_min``.
    """
    usable = F.col("temp_max").between(*plausible) & F.col("temp_min").between(*plausible)
    normals = climate_normals(daily.where(usable))
    wide = normals.groupBy("location").pivot("month_of_year", MONTHS).agg(
        F.first("avg_max").alias("max"), F.first("avg_min").alias("min")
    )
    stats = normals.groupBy("location").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        exact_mean("avg_max").alias("annual_max"),
        exact_mean("avg_min").alias("annual_min"),
    )
    feats = wide.join(stats, "location")
    cols = []
    for m in MONTHS:
        feats = feats.withColumn(f"f{m}_max", F.coalesce(F.col(f"{m}_max"), F.col("annual_max")))
        feats = feats.withColumn(f"f{m}_min", F.coalesce(F.col(f"{m}_min"), F.col("annual_min")))
        cols += [f"f{m}_max", f"f{m}_min"]
    # one row per place; materialised so k-means iterations do not rebuild the input
    vectors = checkpointed(VectorAssembler(inputCols=cols, outputCol="features").transform(feats))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "location", F.col("cluster").cast("int").alias("cluster"), "months", "annual_max", "annual_min"
    )


def next_day_features(daily: DataFrame) -> DataFrame:
    """Rows with today's values, a 7-row mean, the season, and tomorrow's maximum.

    Only pairs of consecutive calendar days are kept, so the target is always
    the next day's value.
    """
    w = Window.partitionBy("location").orderBy("obs_date")
    doy = F.dayofyear("obs_date")
    lo, hi = PLAUSIBLE
    ok = F.col("temp_max").between(lo, hi) & F.col("temp_min").between(lo, hi)
    base = daily.where(F.col("obs_date").isNotNull() & ok)
    rows = base.select(
        "location",
        "obs_date",
        "temp_max",
        "temp_min",
        F.avg("temp_max").over(w.rowsBetween(-6, 0)).alias("ma7"),
        F.sin(F.lit(2 * math.pi) * doy / F.lit(365.25)).alias("season_sin"),
        F.cos(F.lit(2 * math.pi) * doy / F.lit(365.25)).alias("season_cos"),
        F.lead("temp_max").over(w).alias("target"),
        F.lead("obs_date").over(w).alias("_next"),
    )
    return rows.where((F.datediff("_next", "obs_date") == 1) & F.col("target").isNotNull()).drop("_next")


FEATURES = ["temp_max", "temp_min", "ma7", "season_sin", "season_cos"]


def next_day_forecast(daily: DataFrame, holdout: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Train a linear model of tomorrow's maximum on the earlier part of the
    history and score it on the latest ``holdout`` fraction of days.

    Returns, per place, the number of scored days, the model's and the
    persistence forecast's (tomorrow = today) mean absolute errors, and the
    skill ``1 - mae_model / mae_persistence``.
    """
    # materialised once: the cutoff, training and scoring all read it
    rows = checkpointed(next_day_features(daily))
    epoch = F.datediff(F.to_date("obs_date"), F.lit("1970-01-01").cast("date")).cast("double")
    cutoff = rows.select(F.percentile_approx(epoch, 1.0 - holdout, 10000)).scalar()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = vec.transform(rows.where(epoch < cutoff))
    test = vec.transform(rows.where(epoch >= cutoff))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg).fit(train)
    scored = model.transform(test)
    err_model = F.abs(F.col("prediction") - F.col("target"))
    err_persist = F.abs(F.col("temp_max") - F.col("target"))
    out = scored.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(err_model), 2).alias("mae_model"),
        F.round(F.avg(err_persist), 2).alias("mae_persistence"),
    )
    return out.select(
        "*",
        F.when(F.col("mae_persistence") > 0, F.round(1 - F.col("mae_model") / F.col("mae_persistence"), 3)).alias(
            "skill"
        ),
    )
