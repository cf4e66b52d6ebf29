"""Enrichment equals a plain Python cascade with an all-pairs fuzzy tier."""

import os
from collections import Counter

import pytest

from test_names_bruteforce import python_key

from kaiji.operators.resolve import HOLDING_SUFFIXES
from kaiji.plans import jobs
from kaiji.sources import tables as T


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _master(filings):
    best = {}
    for name, filer, sec in filings:
        if filer is None or name is None:
            continue
        key = python_key(name)
        if key == "":
            continue
        rank = (sec is not None, sec or "", _neg(filer))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, filer, sec)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _neg(s):
    return tuple(-ord(c) for c in s) + (0,)


def _resolve(name, master, aliases, cutoff=85):
    key = python_key(name)
    aliased = key in aliases
    lookup = python_key(aliases[key]) if aliased else key
    if lookup == "":
        return None, None
    if lookup in master:
        return master[lookup], "manual" if aliased and lookup != key else "exact"
    hits = {lookup + s for s in HOLDING_SUFFIXES if lookup + s in master}
    if len(hits) == 1:
        return master[hits.pop()], "suffix"
    scored = []
    for cand, (filer, sec) in master.items():
        lcs = _lcs(lookup, cand)
        if 200 * lcs >= cutoff * (len(lookup) + len(cand)):
            score = 200 * lcs / (len(lookup) + len(cand))
            scored.append(((-score, sec is None, _neg(sec or ""), cand), (filer, sec)))
    if scored:
        return min(scored)[1], "fuzzy"
    return None, None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_method_counts_equal_python_cascade(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    filings = [tuple(r) for r in T.read_table(spark, folder, T.CATALOG).select("filerName", "edinetCode", "secCode").collect()]
    master = _master(filings)
    alias_rows = T.read_table(spark, folder, T.ALIASES).collect()
    aliases = {}
    for r in sorted(alias_rows, key=lambda r: r["line"]):
        aliases[r["normalized_name"]] = r["correct_name"]
    pending = jobs.pending_enrichment(spark, folder).select("MajorShareholderName").collect()
    expected_rows = Counter()
    expected_names = {}
    for r in pending:
        name = r["MajorShareholderName"]
        codes, method = _resolve(name, master, aliases) if name is not None else (None, None)
        expected_rows[method] += 1
        expected_names.setdefault(method, set()).add(name)
    got = {r["matchMethod"]: (r["rows"], r["names"]) for r in jobs.match_method_counts(spark, folder).collect()}
    expected = {m: (expected_rows[m], len({n for n in expected_names[m] if n is not None})) for m in expected_rows}
    assert got == expected
    assert {"exact", "fuzzy"} <= set(got)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matched_codes_equal_python_cascade(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    filings = [tuple(r) for r in T.read_table(spark, folder, T.CATALOG).select("filerName", "edinetCode", "secCode").collect()]
    master = _master(filings)
    aliases = {}
    for r in sorted(T.read_table(spark, folder, T.ALIASES).collect(), key=lambda r: r["line"]):
        aliases[r["normalized_name"]] = r["correct_name"]
    got = {
        r["MajorShareholderName"]: ((r["matchedFilerCode"], r["matchedSecCode"]) if r["matchedFilerCode"] else None, r["matchMethod"])
        for r in jobs.enrich_major_shareholders(spark, folder).select(
            "MajorShareholderName", "matchedFilerCode", "matchedSecCode", "matchMethod"
        ).distinct().collect()
    }
    for name, result in got.items():
        assert result == _resolve(name, master, aliases), name


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_alias_lookup_equals_python(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    aliases = {}
    for r in sorted(T.read_table(spark, folder, T.ALIASES).collect(), key=lambda r: r["line"]):
        aliases[r["normalized_name"]] = r["correct_name"]
    names = {r[0] for r in T.read_table(spark, folder, T.MAJOR_HOLDERS).select("MajorShareholderName").collect()}
    keys = {python_key(n) for n in names if n is not None}
    expected = {k: (python_key(aliases[k]) if k in aliases else k, k in aliases) for k in keys}
    got = {r["normalizedName"]: (r["lookupKey"], r["aliased"]) for r in jobs.alias_lookup(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cross_shareholdings_equal_python(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    filings = [tuple(r) for r in T.read_table(spark, folder, T.CATALOG).select("filerName", "edinetCode", "secCode").collect()]
    master = _master(filings)
    aliases = {}
    for r in sorted(T.read_table(spark, folder, T.ALIASES).collect(), key=lambda r: r["line"]):
        aliases[r["normalized_name"]] = r["correct_name"]
    edges = {}
    cache = {}
    for r in T.read_table(spark, folder, T.STRATEGIC_HOLDINGS).collect():
        name = r["NameOfSecurities"]
        if name not in cache:
            cache[name] = _resolve(name, master, aliases) if name is not None else (None, None)
        codes, _ = cache[name]
        held = codes[1] if codes else None
        holder = r["SecuritiesCode"]
        if r["HoldingEntity"] != "ReportingCompany" or holder is None or held is None or holder == held:
            continue
        edges.setdefault((holder, held), set()).add(r["docId"])
    expected = {
        (a, b, len(edges[(a, b)]), len(edges[(b, a)]))
        for (a, b) in edges
        if a < b and (b, a) in edges
    }
    got = {tuple(r) for r in jobs.cross_shareholdings(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_name_master_equals_python(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    filings = [tuple(r) for r in T.read_table(spark, folder, T.CATALOG).select("filerName", "edinetCode", "secCode").collect()]
    got = {r["normalizedName"]: (r["edinetCode"], r["secCode"]) for r in jobs.name_master(spark, folder).collect()}
    assert got == _master(filings)
