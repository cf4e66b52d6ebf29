"""WARC archives compressed with Zstandard, written and read by Spark.

Every record is one Zstandard frame.  A file may begin with a skippable frame
that holds the dictionary its records need, itself compressed or not; the reader
loads it, finds each frame's length from its block headers, decodes one frame
per record and checks the record's headers, lengths and payload digest.

A page whose payload an earlier page has is written as a ``revisit`` record
without the payload.

Defined results for odd input: a null page is an empty payload; a null address
is left out; line breaks in an address are escaped; rows that repeat the first
page's id are all responses; a damaged record becomes a row that says what is
wrong with it, and reading goes on after it where its length is known; an empty
table writes no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji.llm.binary_files import read_files, write_files
from kaiji.llm.common import slices, utf8
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
# A skippable frame without content, all ASCII: it may follow any frame.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_PAGES, DICTIONARY_SAMPLE, DICTIONARY_BYTES = 256, 8_192, 16_384
WRITE_BYTES, WRITES_PER_FILE = 4 << 20, 16
PAGE_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the payload's length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes | None:
    """A dictionary from the beginnings of up to ``DICTIONARY_PAGES`` pages; none if they are too few."""
    rows = pages.select(F.substring("html", 1, DICTIONARY_SAMPLE).alias("html")).filter("html <> ''").limit(DICTIONARY_PAGES).collect()
    if len(rows) < 32:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row.html.encode() for row in rows], k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # samples too much alike
        return None


def write_archives(pages: DataFrame, path: str, date: str, revisit_min_bytes: int = 0) -> None:
    """``pages(page_id, url, html)`` as archive files under ``path``.

    Of pages with equal payloads of at least ``revisit_min_bytes`` the one with
    the smallest id is the response that the others refer to.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha2("html", 256))
    firsts = (
        keyed.filter(F.octet_length("html") >= revisit_min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .select("digest", "first_id")
    )
    firsts = stored(firsts, "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = keyed.join(firsts, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    dictionary = train_dictionary(pages)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True, write_content_size=True)
        # The dictionary goes into every file once, before its first record.
        start = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        out, size, writes = list(start), 0, 0
        for batch in slices(batches):
            for page_id, url, html, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), batch.column(3).to_pylist()):
                out.append(compressor.compress(record(page_id, url, html, first, date)))
                size += len(out[-1])
            if size >= WRITE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(out)], pa.binary())], names=["frames"])
                writes += 1
                out, size = [] if writes % WRITES_PER_FILE else list(start), 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(out)], pa.binary())], names=["frames"])

    write_files(rows.mapInArrow(compress, "frames binary"), path, EMPTY_FRAME, WRITES_PER_FILE)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends, from its header and block headers."""
    flags = data[at + 4]
    single, checksum = flags >> 5 & 1, flags >> 2 & 1
    size_bytes = (single, 2, 4, 8)[flags >> 6]
    end = at + 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + size_bytes
    last = 0
    while not last:
        block = int.from_bytes(data[end : end + 3], "little")
        last, kind, length = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else length)
        if end > len(data) or kind == 3:
            raise ValueError("damaged frame")
    return end + 4 * checksum


def read_records(data: memoryview) -> Iterator[tuple[bytes | None, str | None]]:
    """The bytes of every record of a file, or what is wrong in its place."""
    at, dictionary = 0, None
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic in SKIPPABLE:
            length = int.from_bytes(data[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(data[8 : 8 + length])
                if raw[:4] == FRAME_MAGIC.to_bytes(4, "little"):
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at += 8 + length
            continue
        try:
            if magic != FRAME_MAGIC:
                raise ValueError("no frame begins here")
            end = frame_end(data, at)
        except (ValueError, IndexError) as problem:
            yield None, f"byte {at}: {problem}"
            return
        try:
            yield zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[at:end]), None
        except zstandard.ZstdError as problem:
            yield None, f"byte {at}: {problem}"
        at = end


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; raises ``ValueError`` where they contradict each other."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError("no WARC header")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"headers missing: {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or rest[int(headers["content-length"]) :] != b"\r\n\r\n":
        raise ValueError("the block is not as long as stated")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if headers["warc-type"] == "response":
        length = len(payload)
        if stated and stated != payload_digest(payload):
            raise ValueError("the payload does not have the stated digest")
        stated = stated or payload_digest(payload)
    else:
        lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length, payload = int(lengths[0]) if lengths else None, None
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": stated,
        "payload_bytes": length,
        "payload": payload,
        "problem": None,
    }


RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: headers, payload, and ``problem`` where it is damaged."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(1):
                for data, problem in read_records(memoryview(content.as_buffer())):
                    try:
                        yield parse_record(data) if problem is None else {"problem": problem}
                    except ValueError as wrong:
                        yield {"problem": str(wrong)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += len(row.get("payload") or b"") + 256
            if size >= WRITE_BYTES:
                yield pa.RecordBatch.from_pylist(held, RECORD)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, RECORD)

    schema = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
    return read_files(spark, path).mapInArrow(read, schema)
