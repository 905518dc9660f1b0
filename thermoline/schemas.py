"""Declared schemas of the input and stored tables.

Schemas are always declared, never inferred, so that a malformed file fails
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# One row per landing of a weather-service response.
PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Raw files found in a drop folder, one row per file.
LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# Recorded answers of the weather service, one per request.
SERVICE_RESPONSES = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The silver daily table.
DAILY = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("obs_date", T.TimestampNTZType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DAILY_COLUMNS = [f.name for f in DAILY.fields]

MONTHLY_SUMMARY_COLUMNS = ["location", "month", "avg_max", "avg_min", "abs_max", "abs_min"]
RANGE_STATS_COLUMNS = ["location", "avg_range", "max_range", "min_range"]
MOVING_AVERAGE_COLUMNS = ["location", "obs_date", "temp_max", "moving_avg_7"]

INPUT_TABLES = {
    "locations": LOCATIONS,
    "payloads": PAYLOADS,
    "landing_files": LANDING_FILES,
    "daily_history": DAILY,
    "service_responses": SERVICE_RESPONSES,
}
