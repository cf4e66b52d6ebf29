"""Packing of tokenized documents into training sequences of one length.

Documents are cut into pieces, and pieces are dealt to groups of a bounded
size.  Each group fills as many windows as its ids need by Karmarkar-Karp
differencing: every piece starts as a partial partition of its own, and the two
partitions with the greatest imbalance are merged again and again, the fullest
window of one with the emptiest of the other.  The windows come out nearly
equal; if one still exceeds the capacity, the group is packed anew with one
window more.  Pieces that fill a window stay alone in it.

Defined results for odd input: a null or empty text holds just the end id; an
empty table gives an empty result; rows that repeat an id are packed one by one.
Other columns of the documents are not looked at.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kaiji.llm.common import slices
from kaiji.llm.words import TEXT_BYTES, WordIds, load
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

CAPACITY = 4096
# A piece fills a whole window or at most this share of one: smaller pieces balance better.
SHARE = 4
# Windows and pieces that one group is expected to hold.
GROUP_WINDOWS = 256
GROUP_PIECES = 20_000
# Characters that str.split takes for white space and tokenizers do not.
NO_SPACE = re.compile("[\x1c-\x1f]")


def fold(letters: str) -> str:
    """Lower case letter by letter, as tokenizers do it (a word's last sigma is no exception)."""
    return letters.lower() if letters.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", letters)))


def encode(texts: list[str], words: WordIds) -> list[bytes]:
    """The ids of each text, word by word; texts with characters in ``NO_SPACE`` whole."""
    whole = [at for at, text in enumerate(texts) if NO_SPACE.search(text)]
    lines = pa.array(texts, pa.large_string())
    if whole:
        kept = np.ones(len(texts), bool)
        kept[whole] = False
        lines = pc.if_else(pa.array(kept), lines, "")
    coded = words.joined(pc.utf8_split_whitespace(lines))
    for at, ids in zip(whole, words.whole([texts[at] for at in whole])):
        coded[at] = ids
    return coded


def cut(length: int, capacity: int) -> list[int]:
    """Where the pieces of ``length`` ids start: whole windows first, then equal parts of a window's share."""
    whole = length - length % capacity
    part = max(1, capacity // SHARE)
    return [*range(0, whole, capacity), *range(whole, length, part)]


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: every document encoded, ended by ``end_id`` and cut.

    ``tokenizer`` is the text of a tokenizers JSON file whose words never span
    white space; ``ids`` are little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(load(shared.value), "<u4", fold=fold)
        for batch in slices(batches, TEXT_BYTES):
            coded = [ids + end for ids in encode([text or "" for text in batch.column(1).to_pylist()], words)]
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), coded):
                total = len(ids) // 4
                starts = cut(total, capacity)
                rows += [(doc_id, a, b - a, total, ids[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], total])]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by Karmarkar-Karp differencing into ``windows`` nearly equal sums."""
    # A partition: sums from the fullest to the emptiest window, and each one's chain of items.
    # Chains are linked lists over the items: the first and last item, and what follows each item.
    after = np.full(len(sizes), -1)
    heap = [(-int(size), item, None) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)

    def opened(entry: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if entry[2] is not None:
            return entry[2]
        sums, first, last = np.zeros(windows, np.int64), np.full(windows, -1), np.full(windows, -1)
        sums[0], first[0], last[0] = -entry[0], entry[1], entry[1]
        return sums, first, last

    while len(heap) > 1:
        sums, first, last = opened(heapq.heappop(heap))
        others, other_first, other_last = (part[::-1] for part in opened(heapq.heappop(heap)))
        both = (first >= 0) & (other_first >= 0)
        after[last[both]] = other_first[both]
        sums = sums + others
        first, last = np.where(first >= 0, first, other_first), np.where(other_last >= 0, other_last, last)
        order = np.argsort(-sums, kind="stable")
        merged = sums[order], first[order], last[order]
        heapq.heappush(heap, (int(merged[0][-1] - merged[0][0]), number, merged))
        number += 1
    found = np.zeros(len(sizes), np.int64)
    for window, item in enumerate(opened(heap[0])[1] if heap else ()):
        while item >= 0:
            found[item] = window
            item = after[item]
    return found


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there; no window holds more than ``capacity``."""
    whole = lengths >= capacity
    window = np.zeros(len(lengths), np.int64)
    window[whole] = np.arange(whole.sum())
    rest = lengths[~whole]
    count = -(-int(rest.sum()) // capacity)
    while len(rest):
        found = differencing(rest, count)
        if np.bincount(found, rest).max() <= capacity:
            window[~whole] = found + whole.sum()
            break
        count += 1
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.searchsorted(window[order], window[order])
    offset = np.empty(len(lengths), np.int64)
    offset[order] = starts - starts[first] if len(first) else 0
    return window, offset


def pack(cut_docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut_docs`` with ``sequence_id`` and ``offset``: the sequence of each piece and its place there.

    ``cut_docs`` has a column ``length`` (see ``pieces``); its other columns stay.
    Rows are dealt to groups by their place in the stored table, so a repeated
    document doesn't swell one of them.
    """
    rows = stored(cut_docs, "pieces")
    ids, count = rows.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(1, ids // (GROUP_WINDOWS * capacity), count // GROUP_PIECES)
    at = rows.columns.index("length")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        window, offset = fill(table.column(at).to_numpy(), capacity)
        columns = [*table.columns[:-1], pa.array((key[0].as_py() << 32) + window), pa.array(offset)]
        return pa.Table.from_arrays(columns, names=[*table.column_names[:-1], "sequence_id", "offset"])

    schema = StructType([*rows.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return rows.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(run, schema)
