"""Linking names to filers: tiers, aliases and the similarity join."""

import random

import pytest

from kaiji.operators import resolve

# Invented filer keys and codes.
MASTER = [
    ("若葉商事", "E1", "10010"),
    ("若葉商事hd", "E2", None),
    ("青空瓦斯", "E3", "20020"),
    ("若葉ホールディングス", "E4", "30030"),
    ("青空hd", "E5", None),
    ("青空ホールディングス", "E6", None),
    ("abcdefghix", "E7", None),
    ("abcdefghijklmnopqxyz", "E8", None),
    ("abcdx", "E9", None),
]


def _master(spark):
    return spark.createDataFrame(MASTER, "normalizedName string, edinetCode string, secCode string")


def _resolve(spark, keys, aliases=()):
    lookup = spark.createDataFrame(
        [(k, aliases_map(aliases).get(k, k), k in aliases_map(aliases)) for k in keys],
        "normalizedName string, lookupKey string, aliased boolean",
    )
    got = resolve.resolve_keys(lookup, _master(spark)).collect()
    return {r["lookupKey"]: (r["edinetCode"], r["method"]) for r in got}


def aliases_map(aliases):
    return dict(aliases)


@pytest.mark.parametrize(
    "key,expected",
    [
        ("若葉商事", ("E1", "exact")),
        ("若葉", ("E4", "suffix")),
        ("青空", None),
        ("abcdefghij", ("E7", "fuzzy")),
        ("abcdefghijklmnopqrst", ("E8", "fuzzy")),
        ("abcde", None),
    ],
)
def test_tiers(spark, key, expected):
    assert _resolve(spark, [key]).get(key) == expected


def _filers(spark):
    # Filer names that normalize to the master keys above.
    return spark.createDataFrame(MASTER, "filerName string, edinetCode string, secCode string")


def test_alias_then_exact_is_manual(spark):
    names = spark.createDataFrame([("青空ガス",)], "name string")
    aliases = spark.createDataFrame([(1, "青空ガス", "青空瓦斯")], "line int, normalized_name string, correct_name string")
    got = resolve.resolve_names(names, "name", _filers(spark), aliases).collect()[0]
    assert (got["matchedFilerCode"], got["matchMethod"]) == ("E3", "manual")


def test_empty_key_never_matches(spark):
    # An excluded filer name normalizes to the empty key too; it must not attract excluded holders.
    filers = spark.createDataFrame(
        [("青空信託銀行株式会社", "E0", "1"), ("若葉商事", "E1", "10010")], "filerName string, edinetCode string, secCode string"
    )
    names = spark.createDataFrame([("若葉信託銀行株式会社",), ("青空工業従業員持株会",)], "name string")
    aliases = spark.createDataFrame([], "line int, normalized_name string, correct_name string")
    got = resolve.resolve_names(names, "name", filers, aliases).collect()
    assert all(r["matchedFilerCode"] is None for r in got)


def test_alias_last_line_wins_and_single_hop(spark):
    aliases = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "y"), (3, "y", "z")], "line int, normalized_name string, correct_name string"
    )
    keys = spark.createDataFrame([("a",), ("y",), ("q",)], "normalizedName string")
    got = {r["normalizedName"]: (r["lookupKey"], r["aliased"]) for r in resolve.alias_lookup(keys, aliases).collect()}
    assert got == {"a": ("y", True), "y": ("z", True), "q": ("q", False)}


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_similarity_join_equals_all_pairs(spark):
    rng = random.Random(7)
    alphabet = "abcdeアイウ若葉"
    base = ["".join(rng.choice(alphabet) for _ in range(rng.randint(3, 14))) for _ in range(60)]
    keys = sorted({s if rng.random() < 0.5 else s[:-1] + rng.choice(alphabet) for s in base})
    names = sorted({s for s in base} | {s + rng.choice(alphabet) for s in base[:20]})
    cutoff = 85
    expected = {
        (a, b)
        for a in keys
        for b in names
        if 200 * _lcs(a, b) >= cutoff * (len(a) + len(b))
    }
    kdf = spark.createDataFrame([(k,) for k in keys], "lookupKey string")
    mdf = spark.createDataFrame([(n, "E", None) for n in names], "normalizedName string, edinetCode string, secCode string")
    got = {(r["lookupKey"], r["normalizedName"]) for r in resolve.fuzzy_candidates(kdf, mdf, cutoff).collect()}
    assert got == expected
    assert expected, "the sample should contain matches"


def test_fuzzy_plan_has_no_cartesian_product(spark):
    kdf = spark.createDataFrame([("abcdefghij",)], "lookupKey string")
    mdf = spark.createDataFrame([("abcdefghix", "E", None)], "normalizedName string, edinetCode string, secCode string")
    plan = resolve.fuzzy_candidates(kdf, mdf)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_enrich_keeps_every_row(spark, sf001):
    from kaiji.plans import jobs

    pending = jobs.pending_enrichment(spark, sf001)
    enriched = jobs.enrich_major_shareholders(spark, sf001)
    assert enriched.count() == pending.count()
    methods = {r["matchMethod"] for r in enriched.select("matchMethod").distinct().collect()}
    assert methods <= {"exact", "manual", "suffix", "fuzzy", None}


def test_tier_jobs_partition_the_cascade(spark, sf001):
    from pyspark.sql import functions as F

    from kaiji.plans import jobs

    resolved = jobs.resolve_names(spark, sf001)
    matched = {
        (r["lookupKey"], r["matchedFilerCode"], r["matchMethod"].replace("manual", "exact"))
        for r in resolved.filter(F.col("matchMethod").isNotNull()).collect()
    }
    tiers = set()
    for job in (jobs.match_exact, jobs.match_holdings_suffix, jobs.match_fuzzy):
        rows = {(r["lookupKey"], r["edinetCode"], r["method"]) for r in job(spark, sf001).collect()}
        assert not {k for k, _, _ in rows} & {k for k, _, _ in tiers}
        tiers |= rows
    assert tiers == matched
