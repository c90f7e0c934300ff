"""Stream sources and batch-partitioned result tables."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rewardlens.sources.exports import export_path, read_export

BATCH = "batch"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A landing folder is used as is.  A single file is turned into a glob
    that matches exactly that file, because the file source lists folders.
    """
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_export_stream(spark: SparkSession, export_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The export dataset ``name`` as a file stream with its declared schema."""
    schema = read_export(spark, export_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, export_path(export_dir, name)))


def stream_checkpoint(root: str, job: str) -> str:
    return posixpath.join(root, "_streams", job)


def run_stream(writer, checkpoint: str, trigger: dict | None = None,
               wait: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and, by default, wait for it."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of ``table``.

    A re-run of the same batch replaces that partition whole.
    """
    df.write.mode("overwrite").parquet(posixpath.join(table, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed batches of ``table`` with their ``batch`` column.

    Before the first batch has been written the result is empty with
    ``schema`` plus ``batch``.
    """
    fs, hpath = _fs_path(spark, table)
    if not fs.exists(hpath):
        full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        return spark.createDataFrame([], full)
    return spark.read.option("basePath", table).parquet(table)


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of batches of ``table`` whose write job committed."""
    fs, hpath = _fs_path(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest_snapshot(spark: SparkSession, table: str, before: int | None = None):
    """The newest committed snapshot of ``table`` (below ``before`` if given), or None."""
    batches = [b for b in committed_batches(spark, table) if before is None or b < before]
    if not batches:
        return None
    return spark.read.parquet(posixpath.join(table, f"{BATCH}={batches[-1]}"))


BatchFunction = Callable[[DataFrame, int], None]
