"""Hard negatives, packed sequences and aligned tokenizers against plain versions without tiles, groups or windows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kaiji.llm import alignment, hard_negatives, packing, queries, words


def tokenizer(name):
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    loaded.encode_special_tokens = True
    return loaded


@pytest.fixture(scope="module")
def texts(rows):
    """Words with everything that could trip an encoder that takes words one by one."""
    pick = random.Random(4)
    odd = ["<|endoftext|> and <s> </s>", "a▁b", "Σίσυφος ΟΔΟΣ. İzmir ǅ", "x\x1cy  z\r\n", " lead", "tail ", "don't DON'T 'twas", "é é", "🙂 ok", "x" * 3000]
    mixed = ["".join(pick.choice("  \n\tab'1.,é漢sΣ!") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    return dict(rows) | dict(enumerate(odd + mixed, start=100))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(doc_id, text, "x", 1) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, length string, ids int").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape, most in [((70, 65, 131), 300), ((64, 64, 64), 1 << 28), ((1, 80, 3), 9), ((130, 200, 99), 1 << 27)]:
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def negatives(rows, anchors, positives=5, count=3):
    """All rows against all anchors in plain Python."""
    out = []
    for anchor, label, vector in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own == label) for i, own, other in rows)
        for goal, positive, _ in [s for s in scored if s[2] and s[1] != anchor][:positives]:
            inside = [s for s in scored if not s[2] and 50 * -goal <= 100 * -s[0] <= 95 * -goal]
            out += [(anchor, positive, rank, i, -goal, -s) for rank, (s, i, _) in enumerate(inside[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [(512, 4096), (7, 50)])
def test_hard_negatives(spark, monkeypatch, tile):
    """Ties, copies of one vector, vectors of different lengths, a label of one row; tiles large and small."""
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile[0])
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", tile[1])
    pick = random.Random(3)
    rows = [(i, pick.randrange(3), [pick.randint(-9, 12) for _ in range(40 if i % 9 else 36)]) for i in range(300)]
    rows += [(i, i % 3, rows[5][2]) for i in range(300, 360)] + [(360, 9, [1] * 40), (361, 1, [])]
    odd = [(400, None, [1] * 40), (401, 1, None), (402, 1, [None] * 40), (None, 1, [1]), (403, 1, [1 << 40]), (0, 2, [99])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_hard_negatives_of_the_embeddings(spark, tmp_path):
    pick = random.Random(8)
    rows = [(i, pick.randrange(10), [pick.uniform(-1, 1) for _ in range(8)]) for i in range(400)]
    rows += [(400, 1, [float("nan")] * 8), (401, 1, [float("inf")] * 8), (402, 1, [None] * 8), (403, None, [0.5] * 8)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (label + (i % 7 == 0)) % 10, np.floor(256 * np.float32(v).astype(float)).astype(int).tolist()) for i, label, v in rows[:400]]
    found = queries.mined_negatives(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == negatives(whole, lambda i: i % 50 == 0)


def test_differencing_balances():
    rng = np.random.default_rng(2)
    for count, windows in [(1, 1), (1, 5), (7, 3), (2000, 90)]:
        sizes = rng.integers(1, 600, count)
        sums = np.bincount(packing.differencing(sizes, windows), sizes, windows)
        assert sums.sum() == sizes.sum()
        assert count < 100 or sums.max() - sums.min() < 10
    # The textbook example: the greedy differences leave 2, not the 0 of the best partition.
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.differencing(sizes, 2), sizes)) == [14, 16]


@pytest.mark.parametrize("groups", [1, 5])
def test_packed_sequences_hold_every_id_once(spark, folder, texts, monkeypatch, groups):
    if groups > 1:
        monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    library = tokenizer("word_bpe_49k.json")
    expected = {doc_id: [*library.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text in texts.items()}
    found = queries.packed_sequences(spark, folder).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        ids = expected[row.doc_id][row.start : row.start + row.length]
        assert (len(ids), row.doc_tokens) == (row.length, len(expected[row.doc_id])) and row.length > 0
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.length))
    for spans in [*sequences.values(), *pieces.values()]:
        spans.sort()
        assert [start for start, _ in spans] == [0, *np.cumsum([length for _, length in spans])[:-1]]
    assert {doc_id: sum(n for _, n in spans) for doc_id, spans in pieces.items()} == {doc_id: len(ids) for doc_id, ids in expected.items()}
    total = sum(map(len, expected.values()))
    assert max(sum(n for _, n in spans) for spans in sequences.values()) <= 4096
    assert len(sequences) <= total / 4096 + 2 * groups


def plain_alignment(texts):
    """doc_id -> (sizes, digest, links), from the ends of all tokens of the whole text."""
    first = tokenizer("byte_bpe_50k.json")
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    byte_of = {character: byte for byte, character in words.CHARACTERS.items()}
    out = {}
    for doc_id, text in texts.items():
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            out[doc_id] = ((0, 0, 0, 0), "", Counter())
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        links = Counter()
        j = 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and (ends_b[k - 1] if k else 0) < end:
                links[a[i], b[k]] += 1
                k += 1
        shared = sorted(set(ends_a) & set(ends_b))
        groups = [
            ",".join(str(i) for i, end in zip(a, ends_a) if low < end <= high) + "|" + ",".join(str(i) for i, end in zip(b, ends_b) if low < end <= high)
            for low, high in zip([0, *shared], shared)
        ] if len(a) < 4000 else None
        digest = groups and hashlib.sha256(";".join(groups).encode()).hexdigest()
        out[doc_id] = ((len(a), len(b), len(shared), links.total()), digest, links)
    return out


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_aligned_tokenizers(spark, folder, texts, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    expected = plain_alignment(texts)
    counts = Counter(pair for _, _, links in expected.values() for pair in links)
    highest = defaultdict(int)
    for (a, _), documents in counts.items():
        highest[a] = max(highest[a], documents)
    found = {r.doc_id: r for r in queries.aligned_tokenizers(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for doc_id, (sizes, digest, links) in expected.items():
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == sizes, texts[doc_id]
        assert digest is None or row.groups_sha256 == digest
        assert row.count_sum == sum(counts[pair] * times for pair, times in links.items())
        assert row.n_best == sum(times for pair, times in links.items() if counts[pair] == highest[pair[0]])
    assert sum(not r.n_a for r in found.values()) < 60


def test_tables_without_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.packed_sequences(spark, str(tmp_path)).isEmpty()
    assert queries.aligned_tokenizers(spark, str(tmp_path)).isEmpty()
