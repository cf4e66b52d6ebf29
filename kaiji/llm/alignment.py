"""Alignment of two tokenizers' tokens over the same bytes.

Where a token of each tokenizer ends at the same byte and both next ones begin
with a space, a text is cut into windows, about one word each.  Words recur, so a
window's alignment is worked out once and looked up afterwards.

Inside a window, bytes at which both tokenizers end a token separate groups, and
two tokens are linked if their bytes overlap.  How many documents link a pair of
ids is counted over the whole corpus.  The counts come back to the documents in
blocks of a bounded number of pairs.

The first tokenizer is a byte-level BPE and reads the text after a space; the
second is a SentencePiece model, which adds that space itself.  Byte-level
splitting never joins a single space to what stands before it, and no piece has a
space behind a letter (``cuts_at_spaces`` checks that).  So both always end a
token before a single space, and the ids of a window do not depend on the rest of
its text: each distinct window is encoded once, and its text stands for its ids.
That both tokenizers cover the window's bytes is checked.

Defined results for odd input: strings of special tokens are ordinary text; null
and empty texts, and those that a tokenizer does not keep byte for byte, have no
tokens, zeros in all counts and an empty digest; rows that repeat an id are
separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kaiji.llm.bpe import encoding
from kaiji.llm.common import slices
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

# One space between two characters that are none.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
SPACE_MARK = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# A pair of ids as one number: the first id times this, plus the second.
SECOND = 1 << 24
WINDOWS_KEPT = 300_000
CHANGED = -1
# Pairs whose counts are sent to the tasks at a time (16 bytes each).
BLOCK_PAIRS = 2_000_000
PAIRS_AT_ONCE = 4_000_000


def cuts_at_spaces(pieces: list[str]) -> bool:
    """No piece has a space behind another character, so none reaches over a word's beginning."""
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)


def piece_bytes(piece: str) -> bytes:
    as_byte = BYTE_PIECE.fullmatch(piece)
    return bytes([int(as_byte[1], 16)]) if as_byte else piece.replace(SPACE_MARK, " ").encode()


class Aligner:
    """The alignments of the windows seen so far, under the text that their ids stand for."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.first, self.second = encoding(ranks), SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.by_word = cuts_at_spaces(pieces)
        self.pieces = list(map(piece_bytes, pieces))
        self.lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        self.lengths_b = np.array(list(map(len, self.pieces)))
        self.forget()

    def forget(self) -> None:
        # Window -> its number, or CHANGED if the second tokenizer changes its bytes.
        self.windows: dict[str, int] = {}
        # Of every window: its groups as text; tokens of both kinds, groups, links; and where its links end.
        self.texts: list[str] = []
        self.sizes, self.links, self.ends = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def split(self, text: str) -> list[str]:
        return WORD_BREAK.split(text) if self.by_word else [text]

    def learn(self, windows: set[str]) -> None:
        """Align those of ``windows`` that are not known yet, all at once."""
        if len(self.windows) > WINDOWS_KEPT:
            self.forget()
        new, a, b = [], [], []
        unknown = list(windows - self.windows.keys())
        for window, own in zip(unknown, self.second.encode(unknown, num_threads=1) if unknown else []):
            text = f" {window}"
            if b"".join([self.pieces[i] for i in own]) == text.encode():
                new.append(window)
                a.append(self.first.encode_ordinary(text))
                b.append(own)
            else:
                self.windows[window] = CHANGED
        if not new:
            return
        # Both tokenizers cover the same bytes, so the ends of all windows in a row can be compared.
        counts = np.array([list(map(len, a)), list(map(len, b))]).T
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        stops = ends_a[np.cumsum(counts[:, 0]) - 1]
        # Between two ends of any kind lies the overlap of one pair; ends of both kinds close a group.
        ends, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] * SECOND + b[np.searchsorted(ends_b, ends)]
        linked, grouped = (np.diff(np.searchsorted(found, stops, side="right"), prepend=0) for found in (ends, shared))
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        cuts_a, cuts_b = ([0, *(np.searchsorted(own, shared) + 1).tolist()] for own in (ends_a, ends_b))
        groups = [
            f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}" for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])
        ]
        last = np.cumsum(grouped).tolist()
        self.windows.update(zip(new, range(len(self.texts), len(self.texts) + len(new))))
        self.texts += [";".join(groups[i:j]) for i, j in zip([0, *last], last)]
        self.sizes = np.concatenate([self.sizes, np.column_stack([counts, grouped, linked])])
        self.links = np.concatenate([self.links, links])
        self.ends = np.cumsum(self.sizes[:, 3])

    def document(self, windows: list[str]) -> tuple[list[int], str, bytes, bytes]:
        """The four sizes, the digest of the groups, the distinct pairs and how often each is linked."""
        numbers = list(map(self.windows.__getitem__, windows))
        distinct, times = np.unique(np.array(numbers), return_counts=True)
        if windows == [""] or distinct[0] == CHANGED:
            return [0, 0, 0, 0], "", b"", b""
        digest = hashlib.sha256(";".join(map(self.texts.__getitem__, numbers)).encode()).hexdigest()
        sizes = self.sizes[distinct]
        lengths = sizes[:, 3]
        places = np.arange(lengths.sum()) + np.repeat(self.ends[distinct] - np.cumsum(lengths), lengths)
        pairs, at = np.unique(self.links[places], return_inverse=True)
        linked = np.bincount(at, np.repeat(times, lengths)).astype("<i4")
        return (times @ sizes).tolist(), digest, pairs.astype("<i8").tobytes(), linked.tobytes()


def align_documents(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)`` of every document.

    ``ranks`` are those of a byte-level BPE (see ``bpe.read_ranks``), ``model`` is
    the content of a SentencePiece file.  ``pairs`` are the linked pairs of ids in ascending
    order (int64), ``times`` says how often each is linked (int32).
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in slices(batches):
            split = [aligner.split(text or "") for text in batch.column(1).to_pylist()]
            aligner.learn({window for windows in split for window in windows})
            sizes, digests, pairs, times = zip(*map(aligner.document, split))
            columns = [*(pa.array(column, pa.int64()) for column in zip(*sizes)), pa.array(digests), pa.array(pairs), pa.array(times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many documents link a pair, and whether its first id has no higher count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

        for batch in slices(batches):
            waiting.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"))
            size += len(waiting[-1])
            if size >= PAIRS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    counts = aligned.select("pairs").mapInArrow(run, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = stored(counts.withColumn("first", F.floor(F.col("pair") / SECOND)), "pair-counts")
    most = counts.groupBy("first").agg(F.max("documents").alias("most"))
    return counts.join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score(aligned: DataFrame) -> DataFrame:
    """``aligned`` documents with ``n_best`` and ``count_sum`` in place of their pairs.

    ``count_sum`` adds up the pairs' document counts over all links; ``n_best``
    counts the links whose pair is the commonest of its first id.
    """
    rows = stored(aligned, "aligned-documents")
    counts = stored(document_counts(rows), "best-pairs")
    blocks = -(-counts.count() // BLOCK_PAIRS) or 1
    rows = rows.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for block in range(blocks):
        if block:
            rows = stored(rows, "scored-documents")
        rows = _add_counts(rows, counts.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block))
    return rows.drop("pairs", "times")


def _add_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with the counts of one block of pairs added to their sums."""
    table = counts.toArrow()
    order = np.argsort(table["pair"].to_numpy())
    shared = rows.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy()[order], table["documents"].to_numpy()[order], table["best"].to_numpy()[order])
    )
    names = rows.columns
    at = [names.index(name) for name in ("pairs", "times", "n_best", "count_sum")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, is_best = shared.value
        for batch in slices(batches):
            found = []
            for pairs, times, n_best, count_sum in zip(*(batch.column(i).to_pylist() for i in at)):
                pairs, times = np.frombuffer(pairs, "<i8"), np.frombuffer(times, "<i4")
                place = np.searchsorted(known, pairs)
                here = place < len(known)
                here[here] = known[place[here]] == pairs[here]
                place, times = place[here], times[here].astype(np.int64)
                found.append((n_best + int(times[is_best[place]].sum()), count_sum + int(times @ documents[place])))
            columns = batch.columns
            columns[at[2]], columns[at[3]] = (pa.array(column, pa.int64()) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, rows.schema)
