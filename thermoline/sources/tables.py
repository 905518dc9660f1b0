"""Input tables and the warehouse of stored tables.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  The
warehouse is a folder of Parquet tables grouped in namespaces
(``<root>/<namespace>/<table>``); each table is also registered in the
session catalog as ``<namespace>.<table>`` when possible.

No write changes a file that is there already (see ``versions``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from thermoline import schemas
from thermoline.sources.versions import complete_folders, folder_name, number_of


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a job that writes needs one, since executors must all see it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/thermoline/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back with its real size.

    For tables that a loop joins again and again: a checkpoint keeps the
    planner's estimate, which is the product of both sides for a join.  After
    some passes that number alone has more digits than the driver can hold.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Stored Parquet tables under one root folder.

    Each version of a table has a folder of its own, and the newest complete one
    is the table.  Replacing a table stopped at any point leaves the old version.
    """

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def path(self, namespace: str, table: str) -> str:
        """The folder that holds the table's versions."""
        return f"{self.root}/{namespace}/{table}"

    def current(self, namespace: str, table: str) -> str | None:
        """The folder of the table's newest complete version, if there is one."""
        found = complete_folders(self.spark, self.path(namespace, table))
        return f"{self.path(namespace, table)}/{found[-1]}" if found else None

    def replace(self, df: DataFrame, namespace: str, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new version; return its folder.

        ``df`` may read the table that it replaces.
        """
        current = self.current(namespace, table)
        number = number_of(current.rsplit("/", 1)[1]) + 1 if current else 0
        path = f"{self.path(namespace, table)}/{folder_name(number)}"
        df.write.partitionBy(*partition_by or []).parquet(path)
        if self.register:
            self._register(namespace, table, path)
        return path

    def _register(self, namespace: str, table: str, path: str) -> None:
        """Point the table's name in the session catalog to its new folder.  The
        folder is the table; a catalog that refuses the name leaves it readable by path."""
        spark, name = self.spark, f"`{namespace}`.`{table}`"
        try:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}'")
            if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
                spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        except AnalysisException:
            pass

    def exists(self, namespace: str, table: str) -> bool:
        """True when the table has a complete version with a readable schema."""
        try:
            self.read(namespace, table).schema
        except AnalysisException:
            return False
        return True

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.current(namespace, table) or self.path(namespace, table))
