"""Benchmark decontamination with an FM-index per shard of training text.

Every task gathers documents into shards of bounded size and indexes each: a
suffix array gives the Burrows-Wheeler transform, whose symbols (words) are kept
in a wavelet matrix.  All phrases of the benchmark are searched backwards at
once, one word per step, by rank queries; their occurrences are located by
walking to the next sampled suffix position.  Overlapping occurrences in a
document merge into spans.

No phrase can cover a word that the benchmark lacks, so only runs of benchmark
words at least as long as the shortest phrase are indexed; this changes no
result and keeps the index small.  The benchmark is read in blocks of bounded
size, each searched in turn.

A phrase is ``window`` consecutive words of an item; an item with fewer words is
one phrase.  Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased.

Defined results for odd input: a null text has no words, as document or as item;
an item without words has no phrases; rows that repeat an item id count as one
item; an empty benchmark hits nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiji.llm.common import free_name, slices, utf8
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

WINDOW = 10
SHARD_WORDS = 2_000_000
SAMPLE_EVERY = 16
BLOCK_BYTES = 4 << 20

# Bytes between words become spaces, A-Z become a-z.
WORD_BYTES = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def read_phrases(items: list[tuple[str, bytes]], window: int) -> SimpleNamespace:
    """The distinct phrases of a block of benchmark items, as word numbers from 1."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words(text)]
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[start : start + window]), set()).add(item)
    # Longest first: the first length is the number of search steps, the last the shortest run worth indexing.
    phrases = sorted(found, key=len, reverse=True)
    return SimpleNamespace(
        vocabulary=vocabulary,
        phrases=phrases,
        items=[sorted(found[phrase]) for phrase in phrases],
        lengths=np.array([len(phrase) for phrase in phrases], np.int64),
    )


class WaveletMatrix:
    """Rank and access over a sequence of small numbers, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, highest: int) -> None:
        self.levels = []
        for shift in range(max(1, int(highest).bit_length()) - 1, -1, -1):
            bits = (values >> shift) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            packed = np.r_[packed, np.zeros(8 - len(packed) % 8, np.uint8)].view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            self.levels.append((shift, packed, before, len(values) - int(bits.sum())))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before position ``at``."""
        start = np.zeros_like(at)
        for shift, packed, before, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            a, b = self._ones(packed, before, start), self._ones(packed, before, at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for _, packed, before, zeros in self.levels:
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(packed, before, at)
            symbol = symbol * 2 + one
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by prefix doubling.

    A zero ends a run of words; zeros rank by position, so no comparison runs
    past the end of a run.
    """
    size = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        new = np.empty(size, np.int64)
        ordered = rank[order]
        if step > 1:
            ordered = key[order]
        new[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if new[order[-1]] == size - 1:
            return order
        rank = new
        key = rank * (size + 1) + np.r_[rank[step:] + 1, np.zeros(min(step, size), np.int64)][:size]
        order = np.argsort(key, kind="stable")
        step *= 2


class FMIndex:
    """Backward search over runs of words; ``text`` ends every run with a zero."""

    def __init__(self, text: np.ndarray, highest: int) -> None:
        order = suffix_array(text)
        last = text[order - 1]
        self.matrix = WaveletMatrix(last, highest)
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=highest + 1))]
        # The first word of each run is sampled too: no walk leaves its run.
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def search(self, phrases: list[tuple[int, ...]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per phrase the rows of suffixes that begin with it: from, to."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.before[-1])
        padded = np.zeros((len(phrases), int(lengths[0])), np.int64)
        for row, phrase in enumerate(phrases):
            padded[row, : len(phrase)] = phrase[::-1]
        alive = np.arange(len(phrases))
        for step in range(int(lengths[0])):
            alive = alive[(lengths[alive] > step)]
            symbol = padded[alive, step]
            low[alive] = self.before[symbol] + self.matrix.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.matrix.rank(symbol, high[alive])
            done = lengths[alive] == step + 1
            alive = alive[(low[alive] < high[alive]) & ~done]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to a sampled one."""
        rows, steps, open_ = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_ := open_[~self.sampled[rows[open_]]]):
            symbol = self.matrix.access(rows[open_])
            rows[open_] = self.before[symbol] + self.matrix.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.samples[self.sample_rank[rows]] + steps


def search_shard(texts: list[bytes], phrases: SimpleNamespace) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Per text: its number of words, the merged spans ``[from, to)`` of hit words, the items that hit it."""
    counts, spans, items = [], [[] for _ in texts], [set() for _ in texts]
    runs, documents, offsets = [], [], []
    shortest = int(phrases.lengths[-1]) if phrases.phrases else 0
    for number, text in enumerate(texts):
        found = words(text)
        counts.append(len(found))
        if not shortest or len(found) < shortest:
            continue
        ids = np.fromiter(map(phrases.vocabulary.get, found, repeat(0)), np.int32, len(found))
        edges = np.flatnonzero(np.diff(np.r_[False, ids > 0, False]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= shortest:
                runs += [ids[start:end], [0]]
                documents.append(number)
                offsets.append(start)
    if not runs:
        return counts, spans, [sorted(found) for found in items]
    text = np.concatenate(runs).astype(np.int64)
    starts = np.r_[0, np.flatnonzero(text == 0)[:-1] + 1]
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.phrases, phrases.lengths)
    hits = high - low
    which = np.repeat(np.arange(len(hits)), hits)
    rows = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
    at = index.locate(rows)
    run = np.searchsorted(starts, at, side="right") - 1
    document, first = np.array(documents)[run], at - starts[run] + np.array(offsets)[run]
    order = np.lexsort((first, document))
    for number, start, phrase in zip(document[order].tolist(), first[order].tolist(), which[order].tolist()):
        end = start + int(phrases.lengths[phrase])
        own = spans[number]
        if own and start <= own[-1][1]:
            own[-1] = (own[-1][0], max(end, own[-1][1]))
        else:
            own.append((start, end))
        items[number].update(phrases.items[phrase])
    return counts, spans, [sorted(found) for found in items]


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[SimpleNamespace]:
    """The benchmark's phrases in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield read_phrases([(row.item_id or "", row.text.encode()) for row in part], window)


FOUND = ("n_words", "spans", "items")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, found: tuple[str, str, str] = FOUND
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (from, to: word numbers to remove) and ``items`` (hitting item ids, sorted as text).

    The three columns are named by ``found`` and replace columns of those names.
    """
    empty = (F.lit(0).cast("long"), F.array().cast("array<struct<from:int,to:int>>"), F.array().cast("array<string>"))
    result = docs.drop(*found).select("*", *(value.alias(name) for name, value in zip(found, empty)))
    blocks = benchmark_blocks(benchmark, window, block_bytes)
    result = _search(result, next(blocks, None) or read_phrases([], window))
    for phrases in blocks:
        # Stored, so that neither a task nor the driver holds two blocks.
        result = _search(stored(result, "searched-documents"), phrases)
    return result


def _search(frame: DataFrame, phrases: SimpleNamespace) -> DataFrame:
    """``frame`` with one benchmark block's findings added to its last three columns."""
    shared = frame.sparkSession.sparkContext.broadcast(phrases)
    at = frame.columns.index("text")
    span = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        """Batches until they hold about SHARD_WORDS words."""
        held, size = [], 0
        for batch in slices(batches):
            held.append(batch)
            size += batch.column(at).nbytes
            if size >= SHARD_WORDS * 6:
                yield held
                held, size = [], 0
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            counts, spans, items = search_shard([value for batch in shard for value in utf8(batch.column(at))], shared.value)
            done = 0
            for batch in shard:
                rows = slice(done, done := done + batch.num_rows)
                old_spans, old_items = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
                merged = [_merge([(s["from"], s["to"]) for s in old] + new) for old, new in zip(old_spans, spans[rows])]
                named = [sorted({*old, *new}) for old, new in zip(old_items, items[rows])]
                new = [
                    pa.array(counts[rows], pa.int64()),
                    pa.array([[{"from": a, "to": b} for a, b in own] for own in merged], span),
                    pa.array(named, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], names=batch.schema.names)

    return frame.mapInArrow(run, frame.schema)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a phrase of the benchmark, all columns kept."""
    names = tuple(free_name(docs, name) for name in ("benchmark_words", "benchmark_spans", "benchmark_items"))
    return contamination(docs, benchmark, window, found=names).filter(F.size(names[1]) == 0).select(*docs.columns)
