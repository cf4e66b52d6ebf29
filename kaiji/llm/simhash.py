"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it.  Two fingerprints of 64 bits that differ in at most three bits
differ in at most one bit in one of their 32-bit halves.  So every fingerprint
is filed in two tables by its halves, and looks up, in each, its own half and
the halves one bit away; a match counts after the distance over all 64 bits is
checked.  Of two halves one bit apart exactly one has a zero there, so only
zeros are flipped and every pair is met once.

Defined results for odd input: a text without words (or a null) has fingerprint
zero and links like any other; a text shorter than a shingle is one shingle;
rows that share an id are separate documents, unless they share the text too; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiji.llm.common import free_name, slices, utf8
from kaiji.operators.components import components
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

SEED = 42
CHUNK = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: words split at ASCII space, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = words[start : start + CHUNK + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def text_hash(text: Column) -> Column:
    """Tells rows with one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(text, shingle) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values, pa.int64())], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", text_hash(F.col("text")))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in ``prints(fingerprint)`` at most ``max_bits`` (up to 3) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one flipped bit find distances up to 3")
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
        F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("value")),
    )
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(halves))
    own = F.array(F.struct(F.col("value").alias("value"), F.lit(True).alias("same")))
    ball = F.expr("transform(filter(sequence(0, 31), i -> (value & shiftleft(1L, i)) = 0), i -> struct(value | shiftleft(1L, i) as value, false as same))")
    probes = table.select(F.col("b").alias("a"), "half", F.inline(F.concat(own, ball)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["half", "value"]).filter(near & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, first)`` of every document.

    ``first`` is the document that stays of the component: the one with the
    smallest id and, of those, the smallest hash of the text.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    named = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash")))
    distinct = stored(prints.groupBy("fingerprint").agg(named.alias("first")), "distinct-fingerprints")
    roots = stored(components(close_pairs(distinct.select("fingerprint"), max_bits)), "fingerprint-roots")
    nodes = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(nodes.drop("first").join(first, "root").drop("root"), "fingerprint").withColumn("component_id", F.col("first.doc_id"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents whose fingerprints link, directly or over others, share the
    smallest ``doc_id`` among them.  Equal fingerprints are one node, so a group
    of copies is never expanded into pairs.
    """
    return grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates (the smallest id), all columns kept.

    Documents without an id stay, whatever they resemble.
    """
    own = F.struct("doc_id", "text_hash")
    dropped = grouped(docs, shingle, max_bits).filter(F.col("doc_id").isNotNull() & (own != F.col("first")))
    id_name, hash_name = free_name(docs, "dropped_id"), free_name(docs, "dropped_text")
    dropped = dropped.select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name)).distinct()
    same = (docs["doc_id"] == F.col(id_name)) & (text_hash(docs["text"]) == F.col(hash_name))
    return docs.join(dropped, same, "left_anti")
