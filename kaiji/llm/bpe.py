"""Byte-level BPE encoding and decoding of whole documents.

Most documents are encoded where they lie.  A very long one is cut into
overlapping chunks that are split into pre-tokens in parallel.  A chunk may
start in the middle of a word, so its first pre-tokens can be wrong; but the
split pattern looks only forward, so from the first boundary that a chunk shares
with the chunk before it both agree.  The text is cut at these boundaries, the
pieces are encoded on their own, and their ids are put in order again.

Decoding joins the raw bytes of the ids: a character may be spread over several
ids, so only the joined bytes are valid UTF-8.

Defined results for odd input: a null or empty text has no ids; strings of
special tokens are ordinary text; a null id decodes to no bytes; an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from kaiji.llm.common import free_name, slices
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

# How the rank files' tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# A match this close to a chunk's end could turn out differently with more text.
MARGIN = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file on the machine that plans the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, start: int, low: int, high: int) -> list[int]:
    """Ends of the pre-tokens of ``text`` split from ``start``, those in ``[low, high]``."""
    ends = (match.end() for match in regex.compile(SPLIT_PATTERN).finditer(text, start))
    return [end for end in ends if low <= end <= high]


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with a binary column ``ids``: the text's ids as little-endian unsigned 32-bit integers.

    ``ids`` replaces a column of that name.
    """
    docs = docs.drop("ids")
    whole = F.length(F.coalesce("text", F.lit(""))) <= chunk_chars
    return _encode_column(docs.filter(whole), "text", ranks).unionByName(_encode_long(docs.filter(~whole), ranks, chunk_chars, overlap_chars))


def _encode_column(frame: DataFrame, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """``frame`` with the ids of one text column."""
    shared = frame.sparkSession.sparkContext.broadcast(ranks)
    at = frame.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in slices(batches):
            ids = [np.array(coder.encode_ordinary(value or ""), "<u4").tobytes() for value in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    return frame.mapInArrow(run, StructType([*frame.schema.fields, StructField("ids", BinaryType())]))


def _encode_long(docs: DataFrame, ranks: dict[bytes, int], size: int, overlap: int) -> DataFrame:
    """The same for texts over one chunk: the chunks of one text are worked on by many tasks."""
    key, coded_key = free_name(docs, "text_key"), free_name(docs, "coded_key")
    # A repeated text is encoded once; its digest stands for it.
    docs = docs.withColumn(key, F.sha2("text", 256))
    texts = docs.select(F.col(key).alias("key"), "text").dropDuplicates(["key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_key, text in _rows(batches):
            for start in range(0, len(text), size):
                yield _row(key=text_key, chars=len(text), start=start, chunk=text[start : start + size + overlap])

    chunks = texts.mapInArrow(cut, "key string, chars long, start long, chunk string").repartition("key", "start")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            heads, tails = [], []
            for chars, start, chunk in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                last = start + len(chunk) >= chars
                sure = len(chunk) - (0 if last else MARGIN)
                ends = [0, *boundaries(chunk, 0, 1, sure)]
                heads.append([start + end for end in ends if end <= overlap])
                tails.append([start + end for end in ends if end >= size])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "heads", "tails"],
            )

    split_chunks = stored(chunks.mapInArrow(split, f"{_ddl(chunks)}, heads array<long>, tails array<long>"), "text-chunks")
    # Where this chunk and the one before it first agree; none if a pre-token is longer than the overlap.
    before = split_chunks.select("key", (F.col("start") + size).alias("start"), F.col("tails").alias("before"))
    cuts = split_chunks.join(before, ["key", "start"], "left").select(
        "key", "start", F.when(F.col("start") == 0, 0).otherwise(F.array_min(F.array_intersect("heads", "before"))).alias("cut")
    )
    # A chunk without a cut belongs to the piece that began before it.
    pieces = cuts.filter("cut is not null").groupBy("key").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_key, text, cuts in _rows(batches):
            for piece, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(text)])):
                yield _row(key=text_key, piece=piece, piece_text=text[start:end])

    pieces = texts.join(pieces, "key").mapInArrow(pieces_of, "key string, piece long, piece_text string").repartition("key", "piece")
    coded = _encode_column(pieces, "piece_text", ranks)
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = coded.groupBy("key").agg(in_order.alias("coded")).select(
        F.col("key").alias(coded_key), F.expr("unhex(array_join(transform(coded, p -> hex(p.ids)), ''))").alias("ids")
    )
    return docs.join(joined, docs[key] == F.col(coded_key)).select(*[c for c in docs.columns if c != key], "ids")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row at a time: a text may be very long."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield tuple(column[at].as_py() for column in batch.columns)


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)


def decode(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``coded`` with a binary column ``decoded``: the joined bytes of its column ``ids``, which it replaces."""
    coded = coded.drop("decoded")
    shared = coded.sparkSession.sparkContext.broadcast(ranks)
    at = coded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: value for value, rank in shared.value.items()}.__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return coded.mapInArrow(run, StructType([*coded.schema.fields, StructField("decoded", BinaryType())]))
