"""Saving and reading model tables.

A table is a folder of versions, each a whole Parquet dataset written by one
job run.  Readers take the newest version whose write was committed, so they
never see a half-written one, and a failed write leaves the table as it was.
A merge may read the table that it replaces.  Old versions stay until whoever
owns the folder removes them.

Versions lie in a subfolder that Parquet readers skip, so reading the table's
own folder finds nothing rather than the rows of all versions at once.  Other
tools read the folder that ``saved_path`` names.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
VERSIONS = "_versions"


def versions_path(root: str, name: str) -> str:
    return posixpath.join(root, name, VERSIONS)


def _versions(spark: SparkSession, root: str, name: str) -> dict[int, bool]:
    """Whether each version of a table was committed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(versions_path(root, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    paths = [s.getPath() for s in fs.listStatus(folder)]
    return {int(p.getName().split("=")[1]): bool(fs.exists(hadoop.Path(p, "_SUCCESS")))
            for p in paths if p.getName().startswith(f"{VERSION}=")}


def save_table(df: DataFrame, root: str, name: str,
               partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of table ``name`` under ``root``."""
    following = max(_versions(df.sparkSession, root, name), default=0) + 1
    path = posixpath.join(versions_path(root, name), f"{VERSION}={following}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when table ``name`` has a committed version under ``root``."""
    return any(_versions(spark, root, name).values())


def saved_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of a saved table's newest committed version, a plain Parquet dataset for any reader."""
    committed = [v for v, done in _versions(spark, root, name).items() if done]
    if not committed:
        raise FileNotFoundError(f"no saved table {posixpath.join(root, name)}")
    return posixpath.join(versions_path(root, name), f"{VERSION}={max(committed)}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a saved table."""
    return spark.read.parquet(saved_path(spark, root, name))
