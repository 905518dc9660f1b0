"""Entry points for climate analytics, series structure, fits and history jobs.

Each function takes ``(spark, tables_dir)`` like those of ``table_queries``
and builds its input from the raw tables: silver rows rebuilt from the
landed payloads, the stored ``daily_history`` table, or the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators import clean, climate, fit, history, metrics, revisions, series, spatial
from thermoline.plans.table_queries import _history, _locations, _payloads, dated_silver, silver_rows
from thermoline.sources import bronze
from thermoline.sources.tables import Warehouse, checkpointed, fresh_dir


def climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.climate_normals(dated_silver(spark, tables_dir))


def yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.yearly_extremes(dated_silver(spark, tables_dir))


def frost_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.frost_days(dated_silver(spark, tables_dir))


def degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.degree_days(dated_silver(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.temperature_anomalies(dated_silver(spark, tables_dir))


def approx_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.approx_monthly_quantiles(dated_silver(spark, tables_dir))


def record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.record_highs(dated_silver(spark, tables_dir))


def hot_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hot_streaks(dated_silver(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.coverage_gaps(dated_silver(spark, tables_dir))


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.gap_fill(dated_silver(spark, tables_dir, stored=True))


def monthly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_completeness(dated_silver(spark, tables_dir))


def max_min_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.max_min_regression(silver_rows(spark, tables_dir))


def warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.warming_trend(dated_silver(spark, tables_dir))


def sigma_clipped_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.sigma_clipped_means(silver_rows(spark, tables_dir))


def nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.nearest_neighbors(_locations(spark, tables_dir))


def neighbor_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    nn = spatial.nearest_neighbors(_locations(spark, tables_dir))
    return spatial.neighbor_outliers(dated_silver(spark, tables_dir, stored=True), nn)


def _dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = bronze.latest_landings(_payloads(spark, tables_dir))
    return clean.complete_readings(clean.flatten_daily(docs, keep=("snapshot_date",)))


def reading_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.reading_revisions(_dated_readings(spark, tables_dir))


def forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Stored, since observed and forecast readings are taken from it separately.
    return revisions.forecast_error(checkpointed(_dated_readings(spark, tables_dir)))


def heat_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of heat by place and day, checked against what was observed later."""
    return revisions.heat_warnings(_dated_readings(spark, tables_dir))


def temperature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean maxima estimated at whole degrees around the catalogue's places."""
    return spatial.temperature_map(_locations(spark, tables_dir), dated_silver(spark, tables_dir))


def history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stored history into the rebuilt rows and write the merged table,
    replacing the old one; return the stored merge."""
    merged = history.history_merge(dated_silver(spark, tables_dir, stored=True), _history(spark, tables_dir))
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"), register=False)
    wh.replace(merged, "silver", "daily_merged")
    return wh.read("silver", "daily_merged")


def history_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = history.history_merge(dated_silver(spark, tables_dir, stored=True), _history(spark, tables_dir))
    return metrics.monthly_summary(merged)


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired daily table and, apart from it, the unusable rows with
    their reason; return the repaired table."""
    judged = history.judged_history(_history(spark, tables_dir), _locations(spark, tables_dir))
    wh = Warehouse(spark, fresh_dir(spark, "history"), register=False)
    wh.replace(judged.where(F.col("reason").isNotNull()), "quarantine", "daily_history")
    wh.replace(history.repaired_history(judged), "silver", "daily_history")
    return wh.read("silver", "daily_history")


def monthly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = history.judged_history(_history(spark, tables_dir), _locations(spark, tables_dir))
    return history.monthly_departures(
        silver_rows(spark, tables_dir, keep="latest"), history.repaired_history(judged)
    )


def silver_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.silver_diff(dated_silver(spark, tables_dir), _history(spark, tables_dir))


def climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from thermoline.operators import models

    # The newest readings: older ones may be forecasts.
    return models.climate_clusters(dated_silver(spark, tables_dir, keep="latest"))


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast model trained on the full history: stored daily rows merged with the rebuild."""
    from thermoline.operators import models

    newest = dated_silver(spark, tables_dir, stored=True, keep="latest")
    merged = history.history_merge(newest, _history(spark, tables_dir))
    return models.next_day_forecast(merged)
