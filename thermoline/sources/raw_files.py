"""A drop folder of raw response files as rows, one for each file.

Spark's own file sources pass over names that start with ``_`` or ``.``, but a
drop folder's checks must see every file.  This source lists the folder itself
and deals the files to tasks by size; each task reads only its own files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "file_name string, modified_at timestamp, size_bytes long, body string"
#: Bytes that one task reads, and what opening a file counts for.
TASK_BYTES, OPEN_BYTES = 64 << 20, 1 << 20


class FileGroup(InputPartition):
    """Files for one task: path, modification time and size of each."""

    def __init__(self, files: list[tuple]):
        self.files = files


class DropFolderReader(DataSourceReader):
    def __init__(self, path: str, recursive: bool, task_bytes: int):
        self.path, self.recursive, self.task_bytes = path, recursive, task_bytes

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def partitions(self) -> Sequence[InputPartition]:
        files, folder = self._folder()
        found = files.get_file_info(fs.FileSelector(folder, recursive=self.recursive))
        groups, size = [[]], 0
        for info in sorted((f for f in found if f.is_file), key=lambda f: f.path):
            if size >= self.task_bytes:
                groups.append([])
                size = 0
            groups[-1].append((info.path, info.mtime, info.size))
            size += info.size + OPEN_BYTES
        return [FileGroup(group) for group in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        files, _ = self._folder()
        names = ["file_name", "modified_at", "size_bytes", "body"]
        for path, modified, size in partition.files:
            with files.open_input_stream(path) as stream:
                body = stream.read().decode("utf-8", "replace")
            columns = [pa.array([path]), pa.array([modified], pa.timestamp("us", "UTC")), pa.array([size], pa.int64()), pa.array([body])]
            yield pa.RecordBatch.from_arrays(columns, names)


class DropFolder(DataSource):
    """``spark.read.format("drop_folder").load(path)``; options ``recursive`` and ``taskBytes``."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DropFolderReader:
        recursive = self.options.get("recursive", "true").lower() == "true"
        return DropFolderReader(self.options["path"], recursive, int(self.options.get("taskBytes", TASK_BYTES)))


def read_drop_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every file under ``path``: ``file_name`` (the file's full path),
    ``modified_at`` (session-local time, without zone), ``size_bytes`` and
    ``body`` (UTF-8 text, whole file).

    ``path`` is an absolute path or an address of a store that Arrow reads, such
    as ``hdfs://`` or ``s3://``.  A missing folder is an error, an empty one has
    no rows.
    """
    spark.dataSource.register(DropFolder)
    found = spark.read.format("drop_folder").option("recursive", str(recursive).lower()).load(path)
    return found.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
