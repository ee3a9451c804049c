"""Reading the raw tables and storing warehouse tables as Parquet.

``read_table`` reads one named table of a folder of ``<name>.parquet`` tables.
:class:`Warehouse` keeps each layer as a Parquet table under one root folder:
full rebuilds overwrite, day-partitioned layers replace only the days they
touch. Such a dynamic partition overwrite puts files in place after the job has
read everything, so a merge may read the table that it writes.
There is no transaction log: one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("listing_snapshots", "description_scrapes", "skill_replies",
              "search_pages", "advert_html", "skill_terms")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one named table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def laid_out(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows clustered by their partition values before a partitioned write.

    A rebalance hint lets adaptive execution route each partition value to
    few writers (few files per day) while still splitting a value too large
    for one task, so a hot day does not become one huge task. Micro-batches of
    a stateful stream run without adaptive execution, which ignores the hint:
    there each partition value goes to one writer."""
    if not partition_by:
        return df
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table.

    Rows of a partitioned table are brought together by partition before they are written. Those
    ``in_place`` are already: they come, unshuffled, from a table stored by the same values, and
    each task writes what it has read."""

    CODEC = "zstd"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        """Whether the table has been written: its commit marker, or else any
        visible entry at its top level (never a recursive listing, which on
        a large table would list every file on the driver)."""
        if path_exists(self.spark, os.path.join(self.path(name), "_SUCCESS")):
            return True
        fs, p = _hadoop_fs(self.spark, self.path(name))
        if not fs.exists(p):
            return False
        return any(not e.getPath().getName().startswith(("_", ".")) for e in fs.listStatus(p))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def _writer(self, df: DataFrame, mode: str, partition_by: Sequence[str] = (), in_place: bool = False) -> DataFrameWriter:
        return (df if in_place else laid_out(df, partition_by)).write.mode(mode).option("compression", self.CODEC)

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), in_place: bool = False) -> DataFrame:
        """Replace the whole table (full rebuilds and staging batches)."""
        writer = self._writer(df, "overwrite", partition_by, in_place).option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace a table without partitions by what ``change`` makes of it. The new rows are
        complete in a folder of their own before the old ones go; their files then move over."""
        staging = self.path(f"{name}-{uuid.uuid4().hex[:12]}")
        rows = change(self.read(name))
        self._writer(rows, "errorifexists").parquet(staging)
        self.overwrite(self.spark.createDataFrame([], rows.schema), name)
        fs, folder = _hadoop_fs(self.spark, staging)
        _, table = _hadoop_fs(self.spark, self.path(name))
        for file in fs.listStatus(folder):
            if file.getPath().getName().startswith("part-") and not fs.rename(file.getPath(), table):
                raise OSError(f"{file.getPath()} could not be moved to {table}")
        remove_own_folder(self.spark, staging)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = self._writer(df, "append", partition_by)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str], in_place: bool = False) -> None:
        """Write ``df`` replacing only the partitions it holds rows for."""
        (self._writer(df, "overwrite", partition_by, in_place).option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(self.path(name)))

    def replace_day(self, df: DataFrame, name: str, column: str, day: dt.date) -> None:
        """Make ``df``'s rows of ``day`` the whole contents of that day's
        partition. With no such rows the partition is left empty."""
        rows = df.where(F.col(column) == F.lit(day)).drop(column)
        self._writer(rows, "overwrite").option("partitionOverwriteMode", "static") \
            .parquet(os.path.join(self.path(name), f"{column}={day.isoformat()}"))

    def read_days(self, name: str, column: str, days: Sequence[dt.date]) -> DataFrame:
        """Rows of the given day partitions; no other folder is even listed."""
        folders = [os.path.join(self.path(name), f"{column}={day.isoformat()}") for day in days]
        return self.spark.read.option("basePath", self.path(name)).parquet(*folders)

    def days(self, name: str, column: str) -> set[dt.date]:
        """The days of a table's day partitions, read from their names: no row is
        scanned. Empty for an absent table."""
        fs, p = _hadoop_fs(self.spark, self.path(name))
        if not fs.exists(p):
            return set()
        names = [e.getPath().getName() for e in fs.listStatus(p)]
        days = [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]
        return {dt.date.fromisoformat(d) for d in days if not d.startswith("__")}

    def latest_day(self, name: str, column: str) -> dt.date | None:
        """The latest day among a table's day partitions; None for an absent or empty table."""
        return max(self.days(name, column), default=None)
