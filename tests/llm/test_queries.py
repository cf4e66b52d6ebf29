"""The corpus jobs and the pipeline as they are wired, on tables made up for the test."""

import base64
import hashlib
import os
import zlib

import brute
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kaiji.llm import bpe, exact_dedup, queries, simhash, token_files, web_archive


@pytest.fixture(scope="module")
def items(rows):
    texts = [text for _, text in rows if text]
    return [(1, " ".join(texts[7].split()[20:50])), (2, "two-words"), (3, None), (10, texts[7][:200])]


@pytest.fixture(scope="module")
def folder(spark, rows, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    more = [(doc_id, text, "en", f"src{doc_id % 3}", 1) for doc_id, text in rows]
    spark.createDataFrame(more, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(doc_id, f"http://a{doc_id}.test/", text) for doc_id, text in rows]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def found(frame, *columns):
    assert frame.columns[: len(columns)] == list(columns)
    return {row[0]: tuple(row)[1 : len(columns)] for row in frame.collect()}


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_deduplication_jobs(spark, folder, rows):
    assert found(queries.simhash_components(spark, folder), "doc_id", "fingerprint", "component_id") == brute.near(rows)
    assert found(queries.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == brute.exact(rows)
    assert found(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == brute.repeated_words(rows)


def test_token_jobs(spark, folder, rows):
    library = bpe.encoding(bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    ids = {doc_id: library.encode_ordinary(text or "") for doc_id, text in rows}
    assert found(queries.bpe_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: (len(ids[doc_id]), sha(np.array(ids[doc_id], "<u4").tobytes()), sha((text or "").encode())) for doc_id, text in rows
    }
    other, start, expected = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), 0, {}
    for doc_id, text in rows:
        own = [*other.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert found(queries.token_positions(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_contamination_job(spark, folder, rows, items):
    expected = {
        doc_id: (n, len(hit), len(own), sha(",".join(own).encode()), bool(hit)) for doc_id, (n, hit, own) in brute.contamination(rows, items).items()
    }
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(queries.benchmark_contamination(spark, folder), *columns) == expected


def test_archive_job(spark, folder, rows):
    """Every page against the first page with the same payload."""
    first = {}
    for page_id, html in rows:
        first.setdefault(html or "", page_id)
    expected = {}
    for page_id, html in rows:
        payload, other = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (len(payload), digest, *(("response", None) if other == page_id else ("revisit", other)))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found(queries.web_archives(spark, folder), *columns) == expected


def test_files_of_a_bounded_size(spark, folder, monkeypatch, tmp_path):
    """Several files for one partition, each complete in itself."""
    monkeypatch.setattr(web_archive, "WRITE_BYTES", 1)
    monkeypatch.setattr(web_archive, "WRITES_PER_FILE", 2)
    pages = [(i, None, f"<p>page {i} made up for the test</p>" * 9) for i in range(900)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    web_archive.write_archives(frame, f"{tmp_path}/warc", "2025-01-01T00:00:00Z")
    assert sum(name.startswith("part-") for name in os.listdir(f"{tmp_path}/warc")) > 1
    read = web_archive.read_archives(spark, f"{tmp_path}/warc").collect()
    assert len(read) == 900 and {row.problem for row in read} == {None}
    whole = found(queries.token_positions(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    monkeypatch.setattr(token_files, "SHARD_IDS", 1)
    monkeypatch.setattr(token_files, "SHARDS_PER_FILE", 1)
    assert found(queries.token_positions(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == whole


CLASHING = ["dropped_id", "dropped_text", "keep_id", "keep_digest", "coded_key", "text_key", "key", "piece", "text_hash", "fingerprint", "first", "ids", "probability"]


def test_filters_tell_rows_with_one_id_apart_and_keep_all_columns(spark, rows):
    long = dict(rows)[9]
    few = spark.createDataFrame([(3, long), (5, long), (5, "quite another text than that"), (None, long)], "doc_id long, text string")
    few = few.selectExpr("*", *[f"1 as {name}" for name in CLASHING])
    left = simhash.drop_near_duplicates(few)
    assert left.columns == few.columns
    assert sorted((row.doc_id or 0, row.text[:5]) for row in left.collect()) == [(0, long[:5]), (3, long[:5]), (5, "quite")]
    left = exact_dedup.drop_copies(few)
    assert left.columns == few.columns and sorted(row.doc_id for row in left.collect()) == [5, 5]
    coded = bpe.encode(few, bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")), 100, 20)
    assert coded.count() == 4 and set(coded.columns) == set(few.columns)


def test_pipeline(spark, folder, rows, items):
    """Every stage on what the one before it kept, against the plain versions."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = dict(rows)
    expected = [None, lambda: {i for i, own in brute.exact(left.items()).items() if own[2]}, lambda: {own for _, own in brute.near(left.items()).values()}]
    expected += [lambda: {i for i, (_, hit, _) in brute.contamination(left.items(), items).items() if not hit}, lambda: set(left)]
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language identification"
    for (name, stage), keeps in zip(corpus_pipeline.STAGES, expected, strict=True):
        result = stage(spark, docs, folder)
        kept = {row.doc_id for row in result.select("doc_id").collect()}
        assert keeps is None or kept == keeps(), name
        left = {doc_id: text for doc_id, text in left.items() if doc_id in kept}
        if name != "byte-level BPE":
            assert result.columns == docs.columns, name
            docs = result
    last = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in last} == set(left) and all(row.round_trip for row in last) and len(left) > 5


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
