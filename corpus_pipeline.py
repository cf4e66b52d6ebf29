"""The corpus pipeline: raw documents to token ids, one filter after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  It is
written as Parquet and read back as the next stage's documents, so a stage works
on all that its predecessor kept and a lost executor repeats only its own tasks.

Defined results for odd input: documents without text whose language nothing else
tells are rejected; the filters keep all columns of the documents, whatever their
names, and tell rows with one id apart by their text; an empty table passes all
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji.llm import bpe, decontamination, exact_dedup, language, simhash
from kaiji.llm.common import documents
from kaiji.llm.queries import tokenizer_file
from kaiji.sources.store import stored


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, F.col("lang"), F.col("source"))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, checked by decoding them."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    # Stored in between, so that a task never needs an encoding and a decoding process at once.
    ids = stored(bpe.encode(docs.select("doc_id", "text"), ranks).select("doc_id", "ids", digest), "token-ids")
    same = F.sha2("decoded", 256) == F.col("digest")
    return bpe.decode(ids, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct),
    ("near deduplication", dissimilar),
    ("benchmark decontamination", decontaminated),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
