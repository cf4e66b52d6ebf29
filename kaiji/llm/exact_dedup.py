"""Exact deduplication of documents with a two-pass Bloom filter.

The first pass counts every text's hash in a Bloom filter whose bits only record
"hit at least twice"; the second pass tests every hash against it.  A text that
fails the test is certainly unique and is passed on where it lies.  Only the
possibly repeated rows are shuffled and compared by their full digest, so the
result is exact whatever the filter says.

The filter grows with the number of rows up to ``max_filter_bytes``.  Beyond
that it lets more rows through to the comparison; the result stays the same.

Defined results for odd input: a null text equals an empty one; texts compare
after lower-casing A-Z only; of rows that repeat both id and text one stays; a
null id ranks below every other id; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiji.llm.common import free_name
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

BLOCK = 1 << 16
BITS_PER_ROW = 16
MAX_FILTER_BYTES = 256 << 20


def text_digest(text: str) -> Column:
    """SHA-256 of a text column with A-Z lower-cased, in hex; equal texts have equal digests."""

    @F.pandas_udf("string")
    def digest(texts):
        import pandas as pd

        # Lower-casing bytes touches A-Z only.
        return pd.Series([hashlib.sha256((text or "").encode().lower()).hexdigest() for text in texts], dtype=object)

    return digest(text)


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Three filter positions per 64-bit hash; ``bits`` is a power of two."""
    low = hashes & np.uint64(0xFFFFFFFF)
    high = hashes >> np.uint64(32)
    mask = np.uint64(bits - 1)
    return np.stack([low & mask, high & mask, (low * np.uint64(5) + high * np.uint64(11) + np.uint64(7)) & mask])


def repeat_filter(hashes: DataFrame, rows: int, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Bits hit by two or more of the hashes in the single column of ``hashes``.

    Tasks send the positions they hit, grouped by block of 65,536 bits; the
    blocks are counted apart from each other, and only the finished bits, at
    most ``max_bytes``, come to the driver.
    """
    bits = BLOCK
    while bits < rows * BITS_PER_ROW and bits < max_bytes * 8:
        bits *= 2

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = positions(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), bits).ravel()
            at.sort()
            # A position hit more than twice says no more than one hit twice.
            at = at[np.r_[True, True, at[2:] != at[:-2]][: len(at)]]
            block = (at // BLOCK).astype(np.int32)
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][: len(at)])
            offsets = [part.tobytes() for part in np.split((at % BLOCK).astype(np.uint16), starts[1:])] if len(at) else []
            yield pa.RecordBatch.from_arrays([pa.array(block[starts], pa.int32()), pa.array(offsets, pa.binary())], names=["block", "offsets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, offsets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block not in once:
                    once[block], again[block] = np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)
                at = np.frombuffer(offsets, np.uint16)
                again[block][at[1:][at[1:] == at[:-1]]] = True
                again[block][at[once[block][at]]] = True
                once[block][at] = True
        for block, seen in again.items():
            if seen.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(seen).tobytes()], pa.binary())], names=["block", "bits"])

    found = np.zeros(bits // 8, np.uint8)
    counted = hashes.mapInArrow(hits, "block int, offsets binary").repartition("block").mapInArrow(count, "block int, bits binary")
    for row in counted.collect():
        found[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def maybe_repeated(frame: DataFrame, hash_name: str, found: np.ndarray) -> Column:
    """Whether a row's hash may occur twice; never false for one that does."""
    shared = frame.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def test(hashes):
        import pandas as pd

        bits = shared.value
        at = positions(hashes.to_numpy().view(np.uint64), len(bits) * 8)
        return pd.Series(((bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1).all(axis=0))

    return test(F.col(hash_name))


def copy_decisions(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays.  Only digests are
    stored and shuffled, never texts.
    """
    keys = stored(docs.select("doc_id", text_digest("text").alias("text_sha256")), "text-digests")
    # Numbered after they are stored, so a repeated id still has one winner.
    keys = keys.select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("text_sha256").alias("hash"))
    found = repeat_filter(keys.select("hash"), keys.count(), max_filter_bytes)
    keys = keys.withColumn("repeated", maybe_repeated(keys, "hash", found))
    single = keys.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    several = keys.filter("repeated").select("doc_id", "row", "text_sha256")
    groups = several.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    # Stored, so that Spark can split a large group's rows in the join.
    groups = stored(groups, "text-groups")
    decided = several.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(decided)


def drop_copies(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept.

    A unique text never leaves its partition.
    """
    digest, hashed, keep_id, keep_digest = (free_name(docs, name) for name in ("text_digest", "text_hash", "keep_id", "keep_digest"))
    keyed = docs.withColumn(digest, text_digest("text")).withColumn(hashed, F.xxhash64(digest))
    hashes = stored(keyed.select(hashed), "text-hashes")
    found = repeat_filter(hashes, hashes.count(), max_filter_bytes)
    repeated = maybe_repeated(keyed, hashed, found)
    several = keyed.filter(repeated)
    keep = several.groupBy(digest).agg(F.max("doc_id").alias(keep_id)).withColumnRenamed(digest, keep_digest)
    winners = several.join(keep, (F.col(digest) == F.col(keep_digest)) & F.col("doc_id").eqNullSafe(F.col(keep_id)), "left_semi")
    return keyed.filter(~repeated).unionByName(winners.dropDuplicates([digest])).select(*docs.columns)
