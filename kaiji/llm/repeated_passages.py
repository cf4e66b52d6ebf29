"""Removal of passages that an earlier document already has, by joining pieces cut by content.

Every document is compared with the text of the documents before it.  To spread
the reference over the cluster it is cut into pieces by content: each window of
``window`` words belongs to its anchor, the ten-word sequence in it with the
smallest hash, and neighbouring windows with one anchor form a piece.  Equal
text gives equal pieces wherever it stands, so the pieces are the blocks of an
index that is partitioned by anchor, and a document meets only the blocks that
can hold its text.

Pieces that an earlier document has too, one after the other, are a factor: all
their words repeat.  A factor ends inside a piece, so the pieces at factor
boundaries (same anchor, different text) are checked window by window.  Only the
first document with a piece takes part in that, so a passage in very many
documents costs no more than a rare one, and no pairs are formed.

Hashes are compared two at a time, 128 bits in all.

Defined results for odd input: a null text has no words; documents without an id
keep all their words and are no reference; rows that share an id do not count as
earlier than each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiji.llm.common import slices, utf8
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

WINDOW = 50
ANCHOR_WORDS = 10
# Odd multipliers of two polynomial hashes modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
ROWS = 100_000


class Hashes:
    """Hashes of any word ranges of one document in constant time each."""

    def __init__(self) -> None:
        self.powers = [np.ones(1, np.uint64)] * 4

    def read(self, words: list[bytes]) -> None:
        if len(self.powers[0]) <= len(words):
            size = 2 * len(words) + 1
            factors = [base for one in BASES for base in (one, pow(one, -1, 1 << 64))]
            self.powers = [np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)]) for factor in factors]
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = [np.r_[np.uint64(0), np.cumsum(own * self.powers[2 * i][: len(words)])] for i in (0, 1)]

    def of(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[which][end] - self.sums[which][start]) * self.powers[2 * which + 1][start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0x94D049BB133111EB)


def pieces(hashes: Hashes, count: int, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and content hash of each piece of ``count`` words."""
    grams = np.arange(count - anchor_words + 1)
    value = hashes.of(0, grams, grams + anchor_words)
    # The leftmost smallest hash of every window, by doubling the stretch looked at.
    span, at = 1, grams
    wanted = window - anchor_words + 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = at[:-step], at[step:]
        at = np.where(value[left] <= value[right], left, right)
        span += step
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    ends = np.r_[starts[1:], len(at)]
    return starts, ends - starts, value[at[starts]], hashes.of(1, starts, ends - 1 + window)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, removed, kept_text)`` of every document.

    A word goes if ``window`` consecutive words around it also begin in a
    document with a smaller id.  ``removed`` has the word ranges (from, to) and
    ``kept_text`` the other words, joined by one space.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchor_words = min(ANCHOR_WORDS, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = Hashes(), [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = text.split()
                if len(words) < window:
                    continue
                hashes.read(words)
                found = pieces(hashes, len(words), window, anchor_words)
                rows = len(found[0])
                held.append((np.full(rows, doc_id), np.full(rows, xxhash.xxh3_64_intdigest(text), np.uint64).view(np.int64), *found))
                size += rows
                if size >= ROWS:
                    yield _batch(held, PIECE)
                    held, size = [], 0
        if held:
            yield _batch(held, PIECE)

    found = stored(docs.filter("doc_id is not null").mapInArrow(find, ", ".join(f"{n} {t}" for n, t in PIECE)), "text-pieces")
    # Anchors that several documents have; contested if their pieces differ.
    # Stored, so that Spark can split a hot anchor's pieces in the join.
    anchors = stored(
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("content") < F.max("content")).alias("contested"))
        .filter("low < high")
        .select("anchor", "contested"),
        "shared-anchors",
    )
    shared = stored(found.join(anchors, "anchor"), "shared-pieces")
    firsts = stored(shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")), "first-pieces")
    known = stored(shared.join(firsts, ["anchor", "content"]).select("doc_id", "copy", "start", "windows", "contested", "first"), "known-pieces")
    factors = known.filter("first < doc_id").select("doc_id", "copy", F.col("start").alias("from"), (F.col("start") + F.col("windows") - 1 + window).alias("to"))
    edges = _boundary_windows(docs, known.filter("first = doc_id and contested"), window)
    spans = factors.unionByName(edges).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return _cut(docs, spans)


PIECE = (("doc_id", "long"), ("copy", "long"), ("start", "int"), ("windows", "int"), ("anchor", "long"), ("content", "long"))
WINDOW_ROW = (("doc_id", "long"), ("copy", "long"), ("at", "int"), ("one", "long"), ("two", "long"))


def _batch(held: list[tuple[np.ndarray, ...]], columns: tuple[tuple[str, str], ...]) -> pa.RecordBatch:
    arrays = []
    for (_, kind), parts in zip(columns, zip(*held)):
        whole = np.concatenate(parts)
        arrays.append(pa.array(whole.view(np.int64) if kind == "long" else whole.astype(np.int32)))
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in columns])


def _boundary_windows(docs: DataFrame, check: DataFrame, window: int) -> DataFrame:
    """Ranges of the single windows in the pieces ``check`` that an earlier document has."""
    wanted = check.groupBy(F.col("doc_id").alias("own_id"), "copy").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in slices(batches):
            held = []
            for doc_id, text, copy, parts in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                # Rows that share an id each have their own pieces.
                if np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64) != copy:
                    continue
                hashes.read(text.split())
                at = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in parts])
                held.append((np.full(len(at), doc_id), np.full(len(at), copy), at, hashes.of(0, at, at + window), hashes.of(1, at, at + window)))
            if held:
                yield _batch(held, WINDOW_ROW)

    texts = docs.join(wanted, docs.doc_id == F.col("own_id")).select("doc_id", "text", "copy", "parts")
    windows = stored(texts.mapInArrow(hash_windows, ", ".join(f"{n} {t}" for n, t in WINDOW_ROW)), "boundary-windows")
    firsts = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return windows.join(firsts, ["one", "two"]).filter("first < doc_id").select("doc_id", "copy", F.col("at").alias("from"), (F.col("at") + window).alias("to"))


def _cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents without the words in ``spans``, overlapping ranges merged."""
    spans = spans.select(F.col("doc_id").alias("own_id"), F.struct("copy", "spans").alias("own"))
    # Nearly always one entry; more where rows share an id.
    spans = spans.groupBy("own_id").agg(F.collect_list("own").alias("own"))
    ranges = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, copies in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                words, merged = text.split(), []
                if copies:
                    copy = np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64)
                    for start, end in sorted((s["from"], s["to"]) for own in copies if own["copy"] == copy for s in own["spans"]):
                        if merged and start <= merged[-1]["to"]:
                            merged[-1]["to"] = max(end, merged[-1]["to"])
                        else:
                            merged.append({"from": start, "to": end})
                edges = [0, *(edge for span in merged for edge in (span["from"], span["to"])), len(words)]
                counts.append(len(words))
                removed.append(merged)
                kept.append(b" ".join(word for start, end in zip(edges[::2], edges[1::2]) for word in words[start:end]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "removed", "kept_text"],
            )

    joined = docs.join(spans, docs.doc_id == spans.own_id, "left").select("doc_id", "text", "own")
    return joined.mapInArrow(cut, "doc_id long, n_words long, removed array<struct<from:int,to:int>>, kept_text string")
