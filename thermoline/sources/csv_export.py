"""CSV exports for human inspection.

UTF-8, one header row, quotes inside fields escaped by doubling and fields
holding a comma or quote quoted.  Spark writes a folder of part files; each
part carries the header.  Rows keep the order of the DataFrame's partitions,
so an ordered DataFrame gives part files in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, one_file: bool = False) -> None:
    """Write ``df``; ``one_file`` is for results of a bounded size."""
    (
        (df.coalesce(1) if one_file else df).write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text (empty fields as null)."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .schema(", ".join(f"`{c}` string" for c in columns))
        .csv(path)
    )
