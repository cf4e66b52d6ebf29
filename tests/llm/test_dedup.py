"""Exact copies, near duplicates and repeated passages against plain comparisons of all rows."""

import hashlib

import brute
import pytest
from pyspark.sql import functions as F

from kaiji.llm import exact_dedup, repeated_passages, simhash
from kaiji.operators.components import components


def test_exact_copies(docs, rows):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_decisions(docs).collect()}
    assert found == brute.exact(rows)


def test_exact_copies_with_a_full_filter(docs, rows):
    """A filter too small for its rows lets more through and changes nothing."""
    kept = exact_dedup.drop_copies(docs, max_filter_bytes=1)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, own in brute.exact(rows).items() if own[2])


def test_a_repeated_row_keeps_one(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_dedup.copy_decisions(twice).collect()) == [False, False, True, True]
    assert exact_dedup.drop_copies(twice).count() == 2


def test_near_duplicates(docs, rows):
    found = {r.doc_id: (f"{r.fingerprint % 2**64:016x}", r.component_id) for r in simhash.near_duplicates(docs).collect()}
    expected = brute.near(rows)
    assert found == expected
    left = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert left == {component for _, component in expected.values()}


def test_close_pairs_equal_all_pairs(spark):
    base = [0, -1, 0x0123456789ABCDEF, 0x7FFFFFFF00000000]
    flips = [0, 1, 1 << 31, 1 << 32, 3, 7, 15, (1 << 40) | 1, (1 << 40) | (1 << 62) | 1, (1 << 33) | (1 << 34) | (1 << 5) | 1]
    values = sorted({b ^ f for b in base for f in flips})
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(sorted(pair)) for pair in pairs} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5} | {i: 5 for i in range(200, 260)}


@pytest.mark.parametrize("window", [50, 12])
def test_repeated_passages(docs, rows, window):
    found = repeated_passages.remove_repeats(docs, window)
    n = F.aggregate("removed", F.lit(0), lambda n, span: n + span["to"] - span["from"])
    found = {r.doc_id: (r.n_words, r.n, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in found.withColumn("n", n).collect()}
    expected = brute.repeated_words(rows, window)
    assert found == expected
    assert any(removed for _, removed, _ in expected.values())


def test_passages_cut_at_different_places(spark):
    """The first copy of a window need not be in the first document that has its anchor."""
    words = [f"w{i}" for i in range(200)]
    cuts = [(0, 100), (60, 200), (50, 150), (0, 200), (99, 149), (100, 149)]
    rows = [(i, " ".join([f"x{i}"] + words[a:b] + [f"y{i}"])) for i, (a, b) in enumerate(cuts)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: hashlib.sha256(r.kept_text.encode()).hexdigest() for r in found.collect()} == {
        i: own[2] for i, own in brute.repeated_words(rows).items()
    }


def test_empty_tables(no_docs):
    assert exact_dedup.copy_decisions(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0
