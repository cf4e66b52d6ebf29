"""Reading the stored tables of a filing warehouse folder.

A warehouse folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the catalog (``filings``), the form dimension, the alias dictionary, raw listing
fetches, decoded facts, landed archives and stored product tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kaiji import schemas

# Table names of a warehouse folder.
CATALOG = "filings"
FORM_MASTER = "form_master"
ALIASES = "name_aliases"
LISTINGS = "listing_days"
FACTS = "fact_rows"
ARCHIVES = "filing_archives"
MAJOR_HOLDERS = "major_holders"
STRATEGIC_HOLDINGS = "strategic_holdings"
ENRICHED_HOLDERS = "enriched_holders"
TENDER_FILINGS = "tender_filings"
TENDER_FACTS = "tender_facts"
# Bytes of landed files in one streaming batch.
MAX_BATCH = 64 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole stored table with its stored types.

    Tables with a declared schema are read with it, so a code column is never
    re-inferred (``030000`` stays text).
    """
    schema = schemas.STORED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``name`` is present in the folder (an absent enriched table means nothing is enriched)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A stored table as a file stream: new files landed for it arrive as new rows.

    A table kept as a folder of part files is streamed as that folder; a
    table kept as one file is streamed from the warehouse folder with a file
    name filter.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A long backlog is worked off in batches of bounded size.
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", MAX_BATCH)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
