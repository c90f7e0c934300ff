"""Reading corpus tables, and small helpers that the text jobs share.

A corpus folder holds one Parquet dataset for each table: ``documents``,
``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Texts that a Python task holds at once stay near this many bytes.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder ``root``."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def text_or_empty(name: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, NULL as no bytes."""
    return text_or_empty(name).cast("binary")


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``size`` bytes in each slice."""
    for batch in batches:
        start, held = 0, 0
        for i, value in enumerate(batch.column(column)):
            held += len(value.as_buffer()) if value.is_valid else 0
            if held >= size:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def annotated(docs: DataFrame, find: Callable[[list[bytes]], list], kind: str, text: str = "text") -> DataFrame:
    """(doc, found): each row of ``docs`` as a struct, and what ``find`` says of its text.

    ``text`` names the column to read.  ``find`` gets texts as UTF-8 and returns one value of Spark type ``kind``
    for each.  The row travels with its text, so that a filter on ``found``
    needs no join, and its columns can't clash with new ones.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), utf8(text).alias("text"))
    schema = StructType([packed.schema["doc"], StructField("found", DataType.fromDDL(kind))])
    arrow = to_arrow_type(schema["found"].dataType)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = pa.array(find(part.column("text").to_pylist()), arrow)
            yield pa.RecordBatch.from_arrays([part.column("doc"), found], ["doc", "found"])

    return packed.mapInArrow(work, schema)
