"""Data-quality checks on each layer.

Every check returns rows of ``(check_name string, violations bigint,
passed boolean)``.  Checks over data are distributed aggregations that bring
only counts to the driver; checks over metadata (schemas, table presence)
read no rows.  A failing check is a row with ``passed = false``; it never
raises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoline.functions import documents as docs

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

SILVER_REQUIRED = ["location", "obs_date", "temp_max", "temp_min", "ingested_at"]
SILVER_TYPES = {"obs_date": T.TimestampNTZType(), "temp_max": T.DoubleType(), "temp_min": T.DoubleType()}
GOLD_TABLES = ["monthly_summary", "range_stats", "moving_average"]
MONTHLY_COLUMNS = ["location", "month", "avg_max", "avg_min", "abs_max", "abs_min"]


def _rows(df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One aggregation over ``df`` giving one result row per (name, violations, passed)."""
    cells = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(v.cast("long"), F.lit(0)).alias("violations"),
            F.coalesce(p, F.lit(False)).alias("passed"),
        )
        for name, v, p in checks
    ]
    return df.agg(F.array(*cells).alias("_c")).select(F.inline("_c"))


def _from_values(spark: SparkSession, rows: list[tuple[str, int, bool]]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# ---- bronze: raw files of a drop folder ---------------------------------------------


def is_document_file(file_name: Column) -> Column:
    """The base name (after the last '/') ends in '.json'; names starting with '_' count."""
    return F.substring_index(file_name, "/", -1).endswith(".json")


def _document_files(files: DataFrame) -> DataFrame:
    return files.where(is_document_file(F.col("file_name")))


def check_bronze_present(files: DataFrame) -> DataFrame:
    """At least one document file, whatever its content."""
    n = F.count(F.lit(1))
    v = F.when(n == 0, 1).otherwise(0)
    return _rows(_document_files(files), [("bronze_present", v, v == 0)])


def check_bronze_documents(files: DataFrame) -> DataFrame:
    """Both content checks of the document files from one parse of each file:

    * ``bronze_fields``: every file is one JSON object with the place,
      ``daily`` and its three arrays as keys (a key with a null value passes);
    * ``bronze_alignment``: in every file the three arrays exist, are arrays
      and are equally long.
    """
    d = docs.inspect(_document_files(files), "body")
    keys = (
        F.col("is_document") & F.col("has_city") & F.col("has_daily")
        & F.col("has_time") & F.col("has_max") & F.col("has_min")
    )
    aligned = F.col("is_document") & F.col("arrays_present") & F.coalesce(F.col("equal_lengths"), F.lit(False))
    fields_v, align_v = F.count_if(~keys), F.count_if(~aligned)
    return _rows(
        d,
        [
            ("bronze_fields", fields_v, F.coalesce(fields_v, F.lit(0)) == 0),
            ("bronze_alignment", align_v, F.coalesce(align_v, F.lit(0)) == 0),
        ],
    )


def check_bronze_fields(files: DataFrame) -> DataFrame:
    """Every document file has the place name, ``daily`` and its three arrays as keys."""
    return check_bronze_documents(files).where(F.col("check_name") == "bronze_fields")


def check_bronze_alignment(files: DataFrame) -> DataFrame:
    """In every document file the day, maximum and minimum arrays are equally long."""
    return check_bronze_documents(files).where(F.col("check_name") == "bronze_alignment")


# ---- silver: the stored daily table ---------------------------------------------------


def check_silver_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Required columns exist; the day and measures have the required types."""
    fields = {f.name: f.dataType for f in schema.fields}
    missing = sum(1 for c in SILVER_REQUIRED if c not in fields)
    wrong = sum(1 for c, t in SILVER_TYPES.items() if fields.get(c) != t)
    return _from_values(spark, [("silver_columns", missing, missing == 0), ("silver_types", wrong, wrong == 0)])


def _missing(c: str, numeric: bool) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if numeric else col.isNull()


def contract_checks() -> list[tuple[str, Column, Column]]:
    checks = []
    for c, numeric in (("location", False), ("obs_date", False), ("temp_max", True), ("temp_min", True)):
        v = F.count_if(_missing(c, numeric))
        checks.append((f"not_null_{c}", v, F.coalesce(v, F.lit(0)) == 0))
    return checks


def check_silver_contract(silver: DataFrame) -> DataFrame:
    """No null place, day or measure (NaN counts as null for measures)."""
    return _rows(silver, contract_checks())


def check_silver_unique(silver: DataFrame) -> DataFrame:
    """Surplus rows for repeated (location, obs_date); null equals null."""
    per_key = silver.groupBy("location", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    v = F.coalesce(F.sum(F.col("n") - 1), F.lit(0))
    return _rows(per_key, [("silver_unique", v, v == 0)])


def bound_checks(max_lower: float = -10.0, max_upper: float = 50.0, min_lower: float = -10.0) -> list[tuple[str, Column, Column]]:
    """``max_lower < temp_max < max_upper`` and ``temp_min > min_lower``.

    Null and NaN values are ignored; a bound with no value to test fails with
    zero violations.  A minimum above the maximum is not a violation.
    """
    tmax, tmin = F.col("temp_max"), F.col("temp_min")
    max_ok = tmax.isNotNull() & ~F.isnan(tmax)
    min_ok = tmin.isNotNull() & ~F.isnan(tmin)
    checks = []
    for name, tested, bad in (
        ("max_above_lower", max_ok, tmax <= max_lower),
        ("max_below_upper", max_ok, tmax >= max_upper),
        ("min_above_lower", min_ok, tmin <= min_lower),
    ):
        v = F.count_if(tested & bad)
        checks.append((name, v, (F.count_if(tested) > 0) & (v == 0)))
    return checks


def check_silver_bounds(silver: DataFrame, **bounds: float) -> DataFrame:
    """The stored table's measures lie within the bounds of :func:`bound_checks`."""
    return _rows(silver, bound_checks(**bounds))


class WriteChecks:
    """The row checks of the daily table, counted while its rows are written.

    Write ``watched(rows)`` instead of ``rows``; once that is done, ``results``
    has what :func:`check_silver_contract` and :func:`check_silver_bounds` would
    find in the stored table, without reading it.
    """

    def __init__(self) -> None:
        self._seen = Observation()

    def watched(self, silver: DataFrame) -> DataFrame:
        checks = [*contract_checks(), *bound_checks()]
        cells = [F.struct(F.coalesce(v.cast("long"), F.lit(0)), F.coalesce(p, F.lit(False))).alias(name) for name, v, p in checks]
        return silver.observe(self._seen, *cells)

    def results(self, spark: SparkSession) -> DataFrame:
        return _from_values(spark, [(name, *cell) for name, cell in self._seen.get.items()])


# ---- gold: the stored aggregate tables -------------------------------------------------


def check_gold_tables(spark: SparkSession, warehouse, namespace: str = "gold") -> DataFrame:
    """The three gold tables exist and the monthly summary has its six columns."""
    missing_tables = [t for t in GOLD_TABLES if not warehouse.exists(namespace, t)]
    if "monthly_summary" in missing_tables:
        missing_cols = len(MONTHLY_COLUMNS)
    else:
        cols = set(warehouse.read(namespace, "monthly_summary").columns)
        missing_cols = sum(1 for c in MONTHLY_COLUMNS if c not in cols)
    n = len(missing_tables)
    return _from_values(
        spark, [("gold_tables", n, n == 0), ("monthly_summary_columns", missing_cols, missing_cols == 0)]
    )


def stored_order(df: DataFrame) -> DataFrame:
    """Attach the stored position of each row: part file name and row index in it.

    Part files of an ordered write are numbered in order, so (file, row index)
    is the order in which the rows were written.
    """
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def check_gold_order(stored_range_stats: DataFrame) -> DataFrame:
    """Mean range never increases down the stored rows; equal values pass.

    Adjacent pairs inside one part file are matched by an equi-join on
    (file, row + 1).  Pairs across files compare each file's last row with the
    next file's first row; that step sees one row per file only.
    """
    rows = stored_order(stored_range_stats).select("_file", "_row", "avg_range")
    nxt = rows.select(
        F.col("_file").alias("_nfile"), (F.col("_row") - 1).alias("_prow"), F.col("avg_range").alias("_next")
    )
    inside = rows.join(nxt, (rows["_file"] == nxt["_nfile"]) & (rows["_row"] == nxt["_prow"])).agg(
        F.count_if(F.col("_next") > F.col("avg_range")).alias("v")
    )
    ends = rows.groupBy("_file").agg(
        F.min_by("avg_range", "_row").alias("_first"), F.max_by("avg_range", "_row").alias("_last")
    )
    w = Window.orderBy("_file")
    across = (
        ends.select(F.col("_first"), F.lag("_last").over(w).alias("_prev_last"))
        .agg(F.count_if(F.col("_first") > F.col("_prev_last")).alias("v"))
    )
    total = inside.unionByName(across).agg(F.coalesce(F.sum("v"), F.lit(0)).alias("v"))
    return _rows(total, [("gold_order", F.first("v"), F.first("v") == 0)])


def check_gold_contract(moving: DataFrame) -> DataFrame:
    """No moving-average row lacks a value."""
    v = F.count_if(F.col("moving_avg_7").isNull())
    return _rows(moving, [("gold_moving_avg_not_null", v, F.coalesce(v, F.lit(0)) == 0)])


def check_gold_coverage(range_stats: DataFrame, expected: int | Column) -> DataFrame:
    """The number of distinct locations (a null counts as one) equals ``expected``."""
    distinct = range_stats.select("location").distinct()
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    v = F.abs(exp - F.count(F.lit(1)))
    return _rows(distinct, [("gold_coverage", v, v == 0)])


def gold_not_built(spark: SparkSession) -> DataFrame:
    """The gold checks' rows when the gold tables could not be built: all fail."""
    lacking = {"gold_tables": len(GOLD_TABLES), "monthly_summary_columns": len(MONTHLY_COLUMNS)}
    names = [*lacking, "gold_order", "gold_moving_avg_not_null", "gold_coverage"]
    return _from_values(spark, [(n, lacking.get(n, 0), False) for n in names])


def union_all(results: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, results)
