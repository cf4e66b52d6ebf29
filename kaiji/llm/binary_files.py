"""Binary files written and read through Spark, in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(frame: DataFrame, path: str, separator: str, rows_per_file: int) -> None:
    """Files with the values of the frame's single binary column, at most ``rows_per_file`` in each.

    A partition begins a new file after every ``rows_per_file`` rows, so that no
    file grows beyond what Spark reads as one value (2 GB).
    Spark's text writer puts out a string's bytes as they are.  It ends every
    value with ``separator``, which the file format must allow there.
    """
    column = frame.columns[0]
    frame.select(F.col(column).cast("string").alias("value")).write.option("lineSep", separator).options(compression="none", maxRecordsPerFile=rows_per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of every file that holds anything, one row per file."""
    return spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
