"""Stored tables: Parquet folders read back with naive times.

A table that is replaced keeps its versions: each write goes to a folder of its
own inside the table's, and readers take the newest one that was committed.  A
write that fails or stops leaves the previous rows in place, and a frame read
earlier keeps reading its version.  Old versions can be deleted once nothing
reads them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION = "version-"


def _folder(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version; ``path`` itself for a plain table."""
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return path
    names = sorted((status.getPath().getName() for status in fs.listStatus(folder)), reverse=True)
    for name in names:
        if name.startswith(VERSION) and fs.exists(_folder(spark, f"{path}/{name}/_SUCCESS")[1]):
            return f"{path}/{name}"
    return path


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``, which may read that table.  Returns
    the folder of the new version."""
    version = f"{path}/{VERSION}{time.time_ns():020d}"
    df.write.parquet(version)
    return version


def overwrite_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` over a plain folder, such as that of one streaming batch,
    which a repeated batch fills with the same rows.  With ``partition_by`` only
    the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df``'s rows to the table at ``path``."""
    df.write.mode("append").parquet(current_version(df.sparkSession, path))


def table_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a stored table, unordered.  Naive timestamps come back as
    ``timestamp_ntz``, so no value shifts with the session zone."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_version(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return False
    return current_version(spark, path) != path or any(
        not status.getPath().getName().startswith(VERSION) for status in fs.listStatus(folder))


def partition_values(spark: SparkSession, path: str) -> list[str]:
    """Values of the column by which the folder at ``path`` is partitioned first."""
    fs, folder = _folder(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(name.split("=", 1)[1] for name in names if "=" in name)
