"""The raw exports as Parquet tables.

An export folder holds one Parquet dataset per document collection:

* ``brand_docs``         brand documents
* ``cpg_docs``           manufacturer documents
* ``user_docs``          user documents (repeated copies possible)
* ``receipt_docs``       receipt documents, item lines as JSON array text
* ``user_export_lines``  a later user export as raw text lines
* ``receipt_changes``    the receipt change feed

Reading goes through ``spark.read.parquet`` so that every job gets column
pruning and filter pushdown into the scan.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

EXPORT_TABLES = ("brand_docs", "cpg_docs", "user_docs", "receipt_docs",
                 "user_export_lines", "receipt_changes")


def export_path(root: str, name: str) -> str:
    """Location of one export dataset under ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export dataset from the folder ``root``."""
    if name not in EXPORT_TABLES:
        raise ValueError(f"unknown export {name!r}; expected one of {EXPORT_TABLES}")
    return spark.read.parquet(export_path(root, name))


def register_views(spark: SparkSession, root: str,
                   names: tuple[str, ...] = EXPORT_TABLES) -> None:
    """Register the exports as temporary views for ``spark.sql`` users."""
    for name in names:
        read_export(spark, root, name).createOrReplaceTempView(name)


def default_output_root(spark: SparkSession, export_dir: str) -> str:
    """Where jobs save tables when the caller names no folder.

    This is a folder under the session's warehouse directory, which a
    cluster must set to storage that every executor can reach.  Each export
    folder gets its own model folder, so models of different exports never
    mix.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    source = export_dir.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return posixpath.join(warehouse, "rewardlens", f"{posixpath.basename(source)}-{tag}")
