"""Parsing and validating weather-service response documents.

A response is one JSON object holding the place name (``cidade_nome``) and a
``daily`` object with three parallel arrays: ``time``, ``temperature_2m_max``
and ``temperature_2m_min``.  Other keys are ignored.

Measures are read as text so that a JSON number (``28``, ``28.5``) and numeric
text (``"28.5"``) both survive, then validated and cast.  Everything here is a
Column expression evaluated inside Spark; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON keys of a response document (a file format, so kept as the service names them).
CITY_KEY = "cidade_nome"
DAILY_KEY = "daily"
TIME_KEY = "time"
MAX_KEY = "temperature_2m_max"
MIN_KEY = "temperature_2m_min"

ARRAY_SCHEMA = T.ArrayType(T.StringType())

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(CITY_KEY, T.StringType()),
        T.StructField(
            DAILY_KEY,
            T.StructType(
                [
                    T.StructField(TIME_KEY, ARRAY_SCHEMA),
                    T.StructField(MAX_KEY, ARRAY_SCHEMA),
                    T.StructField(MIN_KEY, ARRAY_SCHEMA),
                ]
            ),
        ),
        T.StructField("_end", T.BooleanType()),
    ]
)
# Put behind a body, inside brackets: only a body that is one whole JSON value
# leaves it the second of two elements.
END_MARK = '{"_end":true}'
STRICT = {"allowSingleQuotes": "false"}

# A day is written yyyy-MM-dd and must be a real calendar date.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A measure is a JSON number or text of an optionally signed decimal number
# with a dot.  JSON numbers reach us re-serialised by the parser, which may use
# an exponent for large magnitudes.
MEASURE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Verdicts of a landed file, in the order they are tested.
VERDICTS = ("not_json", "missing_key", "null_city", "unequal_arrays", "bad_day", "bad_measure", "ok")

# White space stripped around a body: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stripped(body: Column) -> Column:
    """The body without surrounding white space (a byte-order mark is kept)."""
    return F.btrim(body, F.lit(WHITE_SPACE))


def valid_day(day: Column) -> Column:
    """A non-null text that is a real calendar date written yyyy-MM-dd."""
    return day.rlike(DAY_PATTERN) & day.try_cast("date").isNotNull()


def valid_measure(value: Column) -> Column:
    """A non-null text that is a plain decimal number (no NaN, no infinity)."""
    return value.rlike(MEASURE_PATTERN)


def to_day(day: Column) -> Column:
    """The day as a timestamp without zone at midnight (null stays null)."""
    return day.try_cast("date").cast("timestamp_ntz")


def to_measure(value: Column) -> Column:
    return value.try_cast("double")


def _has_key(obj_text: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(obj_text), key), F.lit(False))


INSPECT_COLUMNS = [
    "verdict",
    "defect",
    "city",
    "times",
    "maxs",
    "mins",
    "is_document",
    "has_city",
    "has_daily",
    "has_time",
    "has_max",
    "has_min",
    "arrays_present",
    "equal_lengths",
]


def inspect(df: DataFrame, body: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse each row's ``body`` and classify it.

    Adds the verdict (see ``VERDICTS``), the place name, the three arrays and
    presence flags for each required key to the ``keep`` columns.  The work
    is split into successive projections so that each parse runs once per
    row: strip, then parse and single-object test, then flags.  Key-presence
    fallbacks are only evaluated when the strict parse left something null.
    """
    keep = list(keep)
    stage1 = df.select(*keep, stripped(F.col(body)).alias("_text"))
    t = F.col("_text")
    # The text is parsed once, as the first element of an array that ends in a
    # marker: with exactly these two elements the text is exactly one object.
    # Only when that parse fails (bad syntax, or an object of the wrong shape)
    # is the syntax checked on its own, to tell the two apart.
    wrapped = F.concat(F.lit("["), t, F.lit(f",{END_MARK}]"))
    stage2a = stage1.select(*keep, "_text", F.from_json(wrapped, T.ArrayType(DOCUMENT_SCHEMA), STRICT).alias("_arr"))
    arr = F.col("_arr")
    stage2 = stage2a.select(
        *keep,
        "_text",
        F.when(F.size(arr) == 2, arr[0]).alias("_doc"),
        (
            t.startswith("{")
            & F.coalesce(
                F.when(arr.isNotNull(), (F.size(arr) == 2) & F.coalesce(F.get(arr, F.lit(1))["_end"], F.lit(False))),
                F.try_variant_get(F.try_parse_json(wrapped), "$[1]._end", "boolean"),
                F.lit(False),
            )
        ).alias("is_document"),
    )
    daily = F.col("_doc")[DAILY_KEY]
    stage3 = stage2.select(
        *keep,
        "_text",
        "is_document",
        F.col("_doc")[CITY_KEY].alias("city"),
        daily.isNotNull().alias("_daily_parsed"),
        daily[TIME_KEY].alias("times"),
        daily[MAX_KEY].alias("maxs"),
        daily[MIN_KEY].alias("mins"),
    )
    city, times, maxs, mins = F.col("city"), F.col("times"), F.col("maxs"), F.col("mins")

    def daily_has(arr: Column, key: str) -> Column:
        return arr.isNotNull() | _has_key(F.get_json_object(t, "$." + DAILY_KEY), key)

    def is_array(arr: Column, key: str) -> Column:
        return arr.isNotNull() | F.json_array_length(F.get_json_object(t, f"$.{DAILY_KEY}.{key}")).isNotNull()

    def number_in_text(arr: Column, key: str) -> Column:
        # Only JSON numbers may have an exponent; in the parsed array, text and
        # numbers look alike, so the quotes are sought in the body.
        quoted = F.get_json_object(t, f"$.{DAILY_KEY}.{key}").rlike('"[^"]*[eE][^"]*"')
        return F.exists(arr, lambda v: v.isNotNull() & v.rlike("[eE]")) & quoted

    stage4 = stage3.select(
        *keep,
        "is_document",
        "city",
        "times",
        "maxs",
        "mins",
        (city.isNotNull() | _has_key(t, CITY_KEY)).alias("has_city"),
        (F.col("_daily_parsed") | _has_key(t, DAILY_KEY)).alias("has_daily"),
        daily_has(times, TIME_KEY).alias("has_time"),
        daily_has(maxs, MAX_KEY).alias("has_max"),
        daily_has(mins, MIN_KEY).alias("has_min"),
        (is_array(times, TIME_KEY) & is_array(maxs, MAX_KEY) & is_array(mins, MIN_KEY)).alias("_arrays"),
        ((F.size(times) == F.size(maxs)) & (F.size(maxs) == F.size(mins))).alias("equal_lengths"),
        F.exists(times, lambda d: d.isNotNull() & ~F.coalesce(valid_day(d), F.lit(False))).alias("_bad_day"),
        (
            F.exists(maxs, lambda v: v.isNotNull() & ~F.coalesce(valid_measure(v), F.lit(False)))
            | F.exists(mins, lambda v: v.isNotNull() & ~F.coalesce(valid_measure(v), F.lit(False)))
            | number_in_text(maxs, MAX_KEY)
            | number_in_text(mins, MIN_KEY)
        ).alias("_bad_measure"),
    )
    arrays_ok = F.col("has_daily") & F.col("_arrays")
    broken = F.when(~F.col("is_document"), F.lit("not_json")).when(~(F.col("has_city") & arrays_ok), F.lit("missing_key"))
    # What is wrong apart from a null place name.
    defect = (
        broken.when(~F.col("equal_lengths"), F.lit("unequal_arrays"))
        .when(F.col("_bad_day"), F.lit("bad_day"))
        .when(F.col("_bad_measure"), F.lit("bad_measure"))
        .otherwise(F.lit("ok"))
    )
    verdict = broken.when(city.isNull(), F.lit("null_city")).otherwise(defect)
    return stage4.select(
        *keep,
        verdict.alias("verdict"),
        defect.alias("defect"),
        "city",
        "times",
        "maxs",
        "mins",
        "is_document",
        "has_city",
        "has_daily",
        "has_time",
        "has_max",
        "has_min",
        arrays_ok.alias("arrays_present"),
        "equal_lengths",
    )
