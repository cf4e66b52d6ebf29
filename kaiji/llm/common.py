"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kaiji.session import ship_by_value

ship_by_value(__name__)

# Documents turned into Python objects at a time, so that a batch of long texts
# is never held twice.
SLICE_ROWS = 256


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def slices(batches: Iterator[pa.RecordBatch], size: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``, or of more while they hold about ``size`` bytes.

    Spark keeps a Python process for its next task.  So what a batch no longer
    needs is given back to the system, not kept for later.
    """
    for batch in batches:
        rows = max(SLICE_ROWS, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        give_back_memory()


def give_back_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # glibc only
        trim(0)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")
