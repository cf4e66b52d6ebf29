"""Files as they are fetched: listing JSON, filing ZIP archives, and form and alias CSVs.

A landing folder holds::

    listings/<fetch id>_<listing day>_<HTTP status>_<time of the fetch>.json
    archives/<filing id>_<time of the fetch>.zip
    form_master.csv
    name_aliases.csv

Days are ``yyyy-MM-dd`` and times ``yyyyMMddHHmmss``.  The CSV files have a
header; an empty field is null.  Files with other names are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji import schemas
from kaiji.sources.tables import MAX_BATCH

LISTING_NAME = r"/(\d+)_(\d{4}-\d\d-\d\d)_(\d+)_(\d{14})\.json$"
ARCHIVE_NAME = r"/([^/_]+)_(\d{14})\.zip$"
FILE_TIME = "yyyyMMddHHmmss"
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_listings(spark: SparkSession, landing: str) -> DataFrame:
    """Every listing fetch as a row of the ``listing_days`` table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(f"{landing}/listings")

    def part(number: int) -> Column:
        return F.regexp_extract("path", LISTING_NAME, number)

    fetches = files.filter(F.col("path").rlike(LISTING_NAME)).select(
        part(1).alias("fetchId"),
        part(2).alias("listDate"),
        F.try_to_timestamp(part(4), F.lit(FILE_TIME)).alias("fetchedAt"),
        part(3).alias("httpStatus"),
        F.decode("content", "UTF-8").alias("body"),
    )
    return schemas.conform(fetches, schemas.LISTINGS)


def stream_archives(spark: SparkSession, landing: str) -> DataFrame:
    """Landed archives as a stream of ``(docId, payload)``: each run takes the files that are new."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.zip")
        .option("maxBytesPerTrigger", MAX_BATCH)
        .load(f"{landing}/archives")
    )
    named = files.filter(F.col("path").rlike(ARCHIVE_NAME))
    return named.select(F.regexp_extract("path", ARCHIVE_NAME, 1).alias("docId"), F.col("content").alias("payload"))


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV file with a header, its columns found by name and cast to ``schema``."""
    return schemas.conform(spark.read.csv(path, header=True, multiLine=True, escape='"'), schema)


def read_forms(spark: SparkSession, landing: str) -> DataFrame:
    return _read_csv(spark, f"{landing}/form_master.csv", schemas.FORM_MASTER)


def read_aliases(spark: SparkSession, landing: str) -> DataFrame:
    return _read_csv(spark, f"{landing}/name_aliases.csv", schemas.ALIASES)
