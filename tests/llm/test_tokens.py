"""Encoding, decoding and token files against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kaiji.llm import bpe, packing, token_files
from kaiji.llm.words import WordIds, load


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("chunk, overlap", [(65_536, 1_024), (40, 12), (7, 2)])
def test_encode_equals_the_library_and_decodes(docs, rows, ranks, chunk, overlap):
    """Small chunks put cuts everywhere: in words, numbers, contractions and runs of spaces."""
    few = docs.filter("doc_id <> 17") if chunk < 50 else docs
    coded = bpe.decode(bpe.encode(few, ranks, chunk, overlap), ranks).collect()
    texts, library = dict(rows), bpe.encoding(ranks)
    assert len(coded) == few.count()
    for row in coded:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_words_encoded_once_equal_whole_texts(tokenizer):
    pick, coder = random.Random(1), token_files.WordEncoder(tokenizer)
    texts = ["".join(pick.choice(" \n\tab'1.,é漢s! ") for _ in range(pick.randint(0, 14))) for _ in range(5_000)]
    assert coder.encode(texts) == coder.words.whole(texts)


def test_words_at_the_start_of_a_line_go_straight_to_the_model(tokenizer, monkeypatch):
    coder, slow = token_files.WordEncoder(tokenizer), []
    whole, text = coder.words.whole, "One line.\nAnother line,\nété\n and more"
    monkeypatch.setattr(coder.words, "whole", lambda texts: slow.extend(texts) or whole(texts))
    found = coder.encode([text])
    assert [word for word in slow if word.strip()] == []
    assert found == whole([text])


def test_packed_words_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(load(file.read()), "<u4", fold=packing.fold)
    pick = random.Random(4)
    texts = ["".join(pick.choice(" \n\t\x1c\x85\u3000ab'1.,éİΣς漢s! ") for _ in range(pick.randint(0, 14))) for _ in range(5_000)]
    assert packing.encode(texts, words) == words.whole(texts)


def test_elias_fano():
    pick = random.Random(2)
    for values in ([], [0], [7], [0, 0, 0], [5, 5, 1 << 40], sorted(pick.randrange(1 << 20) for _ in range(1_000))):
        coded, end = token_files.EliasFano.read(memoryview(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes()), 0)
        assert coded.all().tolist() == values
        assert [coded[i] for i in range(len(values))] == values
    assert end < 1_000 * 2


def test_token_files(docs, no_docs, rows, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    expected, start = {}, 0
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.token_table(docs, tokenizer, 2).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    assert token_files.token_table(no_docs, tokenizer, 2).count() == 0


def test_documents_without_an_id_come_first(spark, tokenizer):
    rows = spark.createDataFrame([(5, "a b"), (None, "c"), (-3, None)], "doc_id long, text string")
    found = sorted(token_files.token_table(rows, tokenizer, 2).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -3, 5]
