"""Tables made of folders that are written once and never changed.

Spark ends a write by putting an empty file ``_SUCCESS`` into the folder, and
only folders that have it count.  A write that stops half-way therefore leaves
nothing that a reader would see: a new version of a table takes the place of
the old one at once, and a batch is in a log either whole or not at all.
Folders that no longer count are left for whoever keeps the storage tidy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` that a finished write left, in order."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    files = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(root):
        return []
    found = [f.getPath() for f in files.listStatus(root) if f.isDirectory()]
    return sorted(f.getName() for f in found if files.exists(hadoop_path(f, "_SUCCESS")))


def folder_name(number: int, kind: str = "v") -> str:
    """A new name that sorts by its number; no two writers share one."""
    return f"{kind}{number:019d}-{uuid.uuid4().hex[:12]}"


def number_of(folder: str) -> int:
    return int(folder[1:20])


class BatchLog:
    """An append-only table with one folder for each batch of rows.

    A batch is written once: appending it again after a stop, or a second time,
    changes nothing.  ``joined`` folders hold all batches up to their number and
    take the place of those.  Rows are read with the column ``batch``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folders(self) -> dict[int, str]:
        """The folders that count, by the number of their (last) batch."""
        names = complete_folders(self.spark, self.path)
        joined = [name for name in names if name.startswith("j")][-1:]
        start = number_of(joined[0]) if joined else -1
        later = {number_of(name): name for name in reversed(names) if name.startswith("v") and number_of(name) > start}
        return {number_of(name): name for name in joined} | dict(sorted(later.items()))

    def last(self) -> int:
        """Number of the newest batch; -1 if there is none."""
        return max(self.folders(), default=-1)

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Add a batch, by default under the next number; return its number."""
        have = self.folders()
        batch = max(have, default=-1) + 1 if batch is None else batch
        if batch > max(have, default=-1):
            self._write(rows.select(*self.schema.names, F.lit(batch).cast("long").alias("batch")), folder_name(batch))
        return batch

    def read(self) -> DataFrame:
        """All rows of all batches."""
        return self._read(self.folders())

    def batch(self, number: int) -> DataFrame:
        """The rows of one batch."""
        have = self.folders()
        at = min((k for k in have if k >= number), default=None)
        return self._read({at: have[at]} if at is not None else {}).where(F.col("batch") == number)

    def join_batches(self) -> None:
        """Put all batches into one folder, so that many small ones don't slow reading down."""
        have = self.folders()
        if len(have) > 1:
            self._write(self._read(have), folder_name(max(have), "j"))

    def _read(self, folders: dict[int, str]) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField("batch", T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}" for name in folders.values()])

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.parquet(f"{self.path}/{name}")
