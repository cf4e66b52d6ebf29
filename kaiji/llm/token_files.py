"""Token ids of a corpus in binary files with Elias-Fano document boundaries.

A file holds shards.  A shard is one flat array of ids and two Elias-Fano
sequences: its documents' ids and the offsets at which they end.  Elias-Fano
keeps the low bits of every number as they are and the high bits in unary, about
two bits more per number than any code needs; a select structure over the unary
part finds the i-th number without a table of 64-bit offsets.

Layout of a shard, little-endian: ``TOKENS01``; number of documents, of those
without an id, of token ids (u64 each); smallest document id (i64); bytes per
token id (u64); the two sequences; the token ids; one newline.

Defined results for odd input: a null or empty text holds just the end id;
documents without an id come first; rows that repeat an id all stay, in any
order among themselves; an empty table gives an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kaiji.llm.binary_files import read_files, write_files
from kaiji.llm.common import slices
from kaiji.llm.words import TEXT_BYTES, WordIds, load
from kaiji.session import fresh_dir, ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

MAGIC = b"TOKENS01"
HEAD = "<8sQQQqQ"
SEQUENCE = "<QQQ"
SELECT_EVERY = 64
SHARD_IDS = 8_000_000
SHARDS_PER_FILE = 4

# White space that a cut before a space or newline could tear apart.
SPACES = r"[\t-\r\x1c-\x20\x{85}\pZ]{3}|[\t-\r\x1c-\x20\x{85}\pZ]{2}\z"


class EliasFano:
    """A non-decreasing sequence of numbers from 0, in little more space than it needs."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.size, self.low_bits, self.low = size, low_bits, low
        padded = np.zeros(-(-len(high) // 8) * 8, np.uint8)
        padded[: len(high)] = high
        self.high_bytes, self.high = len(high), padded.view("<u8")
        # Select: how many ones stand before each word of the unary part, sampled.
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.samples = np.searchsorted(ones, np.arange(0, size, SELECT_EVERY), side="right").astype(np.uint32)
        self.before = (ones - np.bitwise_count(self.high))[self.samples].astype(np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = max(0, (top // size).bit_length() - 1) if size else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1 == 1, bitorder="little")
        high = np.zeros((top >> low_bits) + size + 1, bool)
        high[(values >> low_bits) + np.arange(size)] = True
        return cls(size, low_bits, low, np.packbits(high, bitorder="little"))

    def __getitem__(self, number: int) -> int:
        sample = number // SELECT_EVERY
        word, left = int(self.samples[sample]), number - int(self.before[sample])
        while (ones := int(self.high[word]).bit_count()) <= left:
            left -= ones
            word += 1
        bits = int(self.high[word])
        for _ in range(left):
            bits &= bits - 1
        position = word * 64 + (bits & -bits).bit_length() - 1
        start = number * self.low_bits
        low = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little") >> (start % 8)
        return (position - number) << self.low_bits | low & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number, decoded at once."""
        high = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[: self.size] - np.arange(self.size)
        low = np.unpackbits(self.low, bitorder="little", count=self.size * self.low_bits).reshape(self.size, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        high = self.high.view(np.uint8)[: self.high_bytes]
        return struct.pack(SEQUENCE, self.size, self.low_bits, len(high)) + self.low.tobytes() + high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        size, low_bits, high_bytes = struct.unpack_from(SEQUENCE, data, at)
        at += struct.calcsize(SEQUENCE)
        low_bytes = (size * low_bits + 7) // 8
        low = np.frombuffer(data, np.uint8, low_bytes, at)
        high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        return cls(size, low_bits, low, high), at + low_bytes + high_bytes


def write_shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One shard; documents without an id stand first, the rest in ascending order."""
    missing = sum(doc_id is None for doc_id in doc_ids)
    known = np.array(doc_ids[missing:], np.int64)
    lowest = int(known[0]) if len(known) else 0
    tokens = np.concatenate(ids)
    ends = np.cumsum([len(own) for own in ids], dtype=np.int64)
    head = struct.pack(HEAD, MAGIC, len(doc_ids), missing, len(tokens), lowest, tokens.itemsize)
    return head + EliasFano.of(known - lowest).to_bytes() + EliasFano.of(ends).to_bytes() + tokens.tobytes()


def read_shards(data: memoryview) -> Iterator[tuple[list[int | None], EliasFano, np.ndarray]]:
    """Document ids, ends and token ids of every shard of a file."""
    at = 0
    while at < len(data):
        magic, documents, missing, count, lowest, width = struct.unpack_from(HEAD, data, at)
        if magic != MAGIC:
            raise ValueError(f"no shard begins at byte {at}")
        known, at = EliasFano.read(data, at + struct.calcsize(HEAD))
        ends, at = EliasFano.read(data, at)
        tokens = np.frombuffer(data, f"<u{width}", count, at)
        at += count * width + 1
        if known.size + missing != documents or ends.size != documents or (documents and ends[documents - 1] != count):
            raise ValueError("a shard's lengths disagree")
        yield [None] * missing + (known.all() + lowest).tolist(), ends, tokens


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Byte-level splitting never joins a space or a newline to what stands before
    it, so a text can be cut before each of them, and the ids of ' word' do not
    depend on the rest.  Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, tokenizer: str) -> None:
        loaded = load(tokenizer)
        self.type = np.dtype("<u2" if loaded.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = WordIds(loaded, self.type.str, before=" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        # Every text gets a newline, whose id is dropped: so its first word has no space before it.
        odd = pc.match_substring_regex(pa.array(["\n" + text for text in texts], pa.large_string()), SPACES)
        lines = pa.array(["\n" + text.replace("\n", " \n") for text in texts], pa.large_string())
        lines = pc.if_else(odd, "\n", lines)
        whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()
        coded = [ids[self.type.itemsize :] for ids in self.words.joined(pc.split_pattern(lines, " "))]
        for at, ids in zip(whole, self.words.whole([texts[at] for at in whole])):
            coded[at] = ids
        return coded


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``docs(doc_id, text)`` in ascending order of id into files under ``path``.

    ``tokenizer`` is the text of a tokenizers JSON file; ``end_id`` ends every
    document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordEncoder(shared.value)
        end = np.array([end_id], coder.type)
        doc_ids, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_shard(doc_ids, ids)], pa.binary())], names=["shard"])

        for batch in slices(batches, TEXT_BYTES):
            coded = coder.encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, own in zip(batch.column(0).to_pylist(), coded):
                doc_ids.append(doc_id)
                ids.append(np.r_[np.frombuffer(own, coder.type), end])
                size += len(ids[-1])
                if size >= SHARD_IDS:
                    yield shard()
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(rows.mapInArrow(encode, "shard binary"), path, "\n", SHARDS_PER_FILE)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, (doc_ids, ends, tokens) in enumerate(read_shards(memoryview(content.as_buffer()))):
                    stops = ends.all().tolist()
                    starts = [0, *stops[:-1]]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, stops)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": [name] * len(doc_ids),
                            "shard": pa.array([number] * len(doc_ids), pa.int32()),
                            "first": pa.array([doc_ids[0]] * len(doc_ids), pa.int64()),
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "offset": pa.array(starts, pa.int64()),
                            "n_tokens": pa.array([b - a for a, b in zip(starts, stops)], pa.int64()),
                            "ids_crc32": pa.array(sums, pa.int64()),
                        }
                    )

    schema = "file string, shard int, first long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    rows = stored(read_files(spark, path).mapInArrow(read, schema), "token-rows")
    # One row per shard: few enough to be put in one order.
    shards = rows.groupBy("file", "shard").agg(F.min("first").alias("first"), F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy(F.asc_nulls_first("first"), "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("file", "shard", before.alias("before"))
    return rows.join(shards, ["file", "shard"]).select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``docs`` written to new token files in the shared work folder and read back."""
    path = fresh_dir(docs.sparkSession, "token-files")
    write_tokens(docs, tokenizer, end_id, path)
    return read_tokens(docs.sparkSession, path)
