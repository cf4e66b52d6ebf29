"""Resolution of company names to filer codes.

Names printed in filings (major shareholders, securities held) are linked to
the catalog's filers through a cascade of ever looser tiers, each applied only
to what the previous tiers left unmatched:

1. normalize the name to a match key, then replace the key by its manual alias;
2. ``exact``  -- the key equals a filer's key (``manual`` when an alias changed it);
3. ``suffix`` -- exactly one of key + a holding-company suffix is a filer's key;
4. ``fuzzy``  -- the most similar filer key with an indel similarity of at least the cutoff.

Work is done once per distinct key and fanned back to every row, so the cost
follows the number of distinct names, not the number of rows.  The fuzzy tier
is a similarity join: candidate pairs come from an equi-join on rare
character tokens (prefix filtering), are pruned by length and edit distance
in the JVM, and only the survivors are scored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiji.functions.names import normalize_names
from kaiji.session import ship_by_value, work_dir

ship_by_value(__name__)

# Holding-company suffixes tried by the suffix tier, in key form (normalized, lower case).
HOLDING_SUFFIXES = (
    "ホールディングス",
    "グループホールディングス",
    "フィナンシャルホールディングス",
    "グローバルホールディングス",
    "hd",
    "hds",
    "ghd",
    "fhd",
)
DEFAULT_CUTOFF = 85


# ---------------------------------------------------------------------------
# Dictionaries: filer master and manual aliases
# ---------------------------------------------------------------------------


def name_master(filers: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """One ``(normalizedName, edinetCode, secCode)`` per non-empty filer key.

    ``filers`` holds ``(filerName, edinetCode, secCode)``.  Former names of a
    filer stay as keys of their own.  When one key belongs to several filers,
    the highest ``secCode`` wins (listed companies first, nulls last), then the
    lowest ``edinetCode``.  ``keyed`` may supply already computed
    ``(name, normalizedName)`` pairs covering the filer names.
    """
    named = filers.filter(F.col("edinetCode").isNotNull() & F.col("filerName").isNotNull())
    if keyed is None:
        keyed = normalize_names(named.select("filerName").distinct(), "filerName")
    else:
        keyed = keyed.withColumnRenamed("name", "filerName")
    keyed = keyed.filter(F.col("normalizedName") != "")
    joined = named.select("filerName", "edinetCode", "secCode").join(keyed, "filerName")
    rank = Window.partitionBy("normalizedName").orderBy(
        F.desc_nulls_last("secCode"), F.asc_nulls_last("edinetCode")
    )
    return (
        joined.select("normalizedName", "edinetCode", "secCode")
        .distinct()
        .withColumn("__r", F.row_number().over(rank))
        .filter("__r = 1")
        .drop("__r")
    )


def load_aliases(aliases: DataFrame) -> DataFrame:
    """One target per alias key: the target of the key's last line wins."""
    return aliases.groupBy("normalized_name").agg(F.max_by("correct_name", "line").alias("correct_name"))


def alias_lookup(keys: DataFrame, aliases: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Map each ``normalizedName`` of ``keys`` to its ``lookupKey``.

    The alias target (itself normalized) replaces the key when the key equals
    an alias key exactly; otherwise the key is kept.  Single hop: a target
    that is an alias key itself is not followed.  ``keyed`` may supply already
    computed ``(name, normalizedName)`` pairs covering the targets.
    """
    loaded = load_aliases(aliases)
    if keyed is None:
        targets = normalize_names(loaded, "correct_name", "target")
    else:
        targets = loaded.join(
            keyed.select(F.col("name").alias("correct_name"), F.col("normalizedName").alias("target")), "correct_name"
        )
    targets = targets.select(F.col("normalized_name").alias("normalizedName"), "target")
    return keys.select("normalizedName").distinct().join(targets, "normalizedName", "left").select(
        "normalizedName",
        F.coalesce("target", "normalizedName").alias("lookupKey"),
        F.col("target").isNotNull().alias("aliased"),
    )


# ---------------------------------------------------------------------------
# Tiers
# ---------------------------------------------------------------------------


def match_exact(keys: DataFrame, master: DataFrame) -> DataFrame:
    """Keys (``lookupKey``) equal to a filer key."""
    return keys.join(master.withColumnRenamed("normalizedName", "lookupKey"), "lookupKey", "inner").select(
        "lookupKey", "edinetCode", "secCode", F.lit("exact").alias("method")
    )


def match_suffix(keys: DataFrame, master: DataFrame, suffixes=HOLDING_SUFFIXES) -> DataFrame:
    """Keys for which exactly one key + suffix is a filer key.

    Two hits reject the key even when both belong to the same filer.
    """
    cands = keys.select("lookupKey", F.explode(F.array(*[F.lit(s) for s in suffixes])).alias("suffix")).select(
        "lookupKey", F.concat("lookupKey", "suffix").alias("normalizedName")
    )
    hits = cands.join(master, "normalizedName", "inner")
    return (
        hits.groupBy("lookupKey")
        .agg(
            F.count_distinct("normalizedName").alias("n"),
            F.min_by(F.struct("edinetCode", "secCode"), "normalizedName").alias("m"),
        )
        .filter("n = 1")
        .select("lookupKey", "m.edinetCode", "m.secCode", F.lit("suffix").alias("method"))
    )


def _tokens(df: DataFrame, key: str) -> DataFrame:
    """``(key, token)`` for every character occurrence: the k-th copy of a character is its own token.

    Computed with array functions inside each row, so it needs no shuffle.
    """
    chars = F.split(F.col(key), "")
    counted = F.transform(
        chars,
        lambda c, i: F.concat_ws("\u0000", c, F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x == c)).cast("string")),
    )
    return df.select(key, F.explode(counted).alias("token")).filter(~F.col("token").startswith("\u0000"))


def _join_keys(tokens: DataFrame, freq: DataFrame, key: str, cutoff: int) -> DataFrame:
    """Pairs of rare tokens of each key, at least one of which every similar key has too.

    Keys that must share ``need`` tokens share two of the rarest
    ``len - need + 2`` of each side (prefix filtering), so they meet on a pair;
    a pair is far rarer than its tokens.  Very short keys may share just one
    token and meet on one of the rarest ``len - need + 1`` as well.
    """
    ranked = tokens.join(freq, "token")
    order = Window.partitionBy(key).orderBy("freq", "token")
    size = Window.partitionBy(key)
    with_rank = ranked.withColumn("rk", F.row_number().over(order)).withColumn("len", F.count(F.lit(1)).over(size))
    need = F.expr(f"cast(ceil({cutoff} * len / (200 - {cutoff})) as int)")
    rare = with_rank.filter(F.col("rk") <= F.col("len") - need + 2)
    short = F.col("len") <= F.lit(((200 - cutoff) / cutoff) ** 2)
    grouped = rare.groupBy(key).agg(
        F.array_sort(F.collect_list("token")).alias("rare"),
        F.collect_list(F.when(short & (F.col("rk") <= F.col("len") - need + 1), F.col("token"))).alias("single"),
    )
    pairs = F.flatten(F.transform("rare", lambda a, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda b: F.concat_ws("\u0001", a, b))))
    return grouped.select(key, F.explode(F.concat(pairs, "single")).alias("token"))


@F.pandas_udf(T.IntegerType())
def _lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Length of the longest common subsequence of each pair.

    Bit-parallel: a whole row of the comparison is one number, whose zeros mark
    where the subsequence grows.
    """

    def lcs(x: str, y: str) -> int:
        places: dict[str, int] = {}
        for i, char in enumerate(x):
            places[char] = places.get(char, 0) | 1 << i
        full = row = (1 << len(x)) - 1
        for char in y:
            common = row & places.get(char, 0)
            row = (row + common | row - common) & full
        return len(x) - row.bit_count()

    return pd.Series([lcs(x, y) for x, y in zip(a, b)], dtype="int32")


def fuzzy_candidates(keys: DataFrame, master: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Every ``(lookupKey, normalizedName)`` pair that can reach the cutoff, with its score.

    The score is ``200 * LCS / (len(a) + len(b))`` (indel similarity).  A pair
    at or above cutoff ``c`` shares at least ``ceil(c*len/(200-c))`` character
    tokens with each side, so it must share two of its rarest ones: candidates
    come from an equi-join on pairs of rare tokens, never from all pairs.
    """
    ktok = _tokens(keys.select("lookupKey").distinct(), "lookupKey")
    mtok = _tokens(master.select("normalizedName").distinct(), "normalizedName")
    freq = ktok.select("token").unionAll(mtok.select("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    kpre = _join_keys(ktok, freq, "lookupKey", cutoff)
    mpre = _join_keys(mtok, freq, "normalizedName", cutoff)
    la, lb = F.length("lookupKey"), F.length("normalizedName")
    near_lengths = (200 - cutoff) * F.least(la, lb) >= cutoff * F.greatest(la, lb)
    pairs = kpre.join(mpre, "token").filter(near_lengths).select("lookupKey", "normalizedName").distinct()
    bound = F.floor((100 - cutoff) * (la + lb) / 100).cast("int")
    # With a limit the distance is not worked out beyond it; it is -1 there.
    pruned = pairs.filter(F.call_function("levenshtein", "lookupKey", "normalizedName", bound) >= 0)
    # Marked nondeterministic so the optimizer evaluates the Python score once
    # per pair instead of copying it into a pushed-down filter.
    scored = pruned.withColumn("lcs", _lcs_length.asNondeterministic()("lookupKey", "normalizedName"))
    return scored.filter(200 * F.col("lcs") >= cutoff * (la + lb)).select(
        "lookupKey", "normalizedName", (200.0 * F.col("lcs") / (la + lb)).alias("score")
    )


def match_fuzzy(keys: DataFrame, master: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Best-scoring filer key per key at or above ``cutoff``.

    Ties go to the higher ``secCode`` (nulls last), then the smaller key.
    """
    cands = fuzzy_candidates(keys, master, cutoff).join(master, "normalizedName")
    best = Window.partitionBy("lookupKey").orderBy(
        F.desc("score"), F.desc_nulls_last("secCode"), F.asc("normalizedName")
    )
    return (
        cands.withColumn("__r", F.row_number().over(best))
        .filter("__r = 1")
        .select("lookupKey", "edinetCode", "secCode", F.lit("fuzzy").alias("method"))
    )


# ---------------------------------------------------------------------------
# Cascade
# ---------------------------------------------------------------------------


def resolve_keys(lookup: DataFrame, master: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Match each distinct non-empty ``lookupKey`` through the exact, suffix and fuzzy tiers.

    The exact and suffix tiers are cheap equi-joins, so both run on every key
    and the exact hit wins; that result is stored once.  Only the keys neither
    tier matched go on to the costly fuzzy tier.  Returns ``(lookupKey,
    edinetCode, secCode, method)`` for matched keys only.
    """
    keys = lookup.select("lookupKey").filter(F.col("lookupKey") != "").distinct()
    cheap = match_exact(keys, master).withColumn("tier", F.lit(1)).unionByName(
        match_suffix(keys, master).withColumn("tier", F.lit(2))
    )
    best = F.min_by(F.struct("edinetCode", "secCode", "method"), "tier")
    settled = cheap.groupBy("lookupKey").agg(best.alias("m")).select(
        "lookupKey", "m.edinetCode", "m.secCode", "m.method"
    )
    work_dir(lookup.sparkSession)
    settled = settled.checkpoint()
    rest = keys.join(settled.select("lookupKey"), "lookupKey", "left_anti")
    return settled.unionByName(match_fuzzy(rest, master, cutoff))


def resolve_names(
    names: DataFrame,
    name_col: str,
    filers: DataFrame,
    aliases: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Resolve every distinct non-null ``name_col`` of ``names`` against the filers.

    ``filers`` holds ``(filerName, edinetCode, secCode)``.  The names, the filer
    names and the alias targets are normalized together in one pass over their
    distinct union, which is stored once and feeds the filer master, the alias
    lookup and every tier.  Returns ``(name_col, normalizedName, lookupKey,
    matchedFilerCode, matchedSecCode, matchMethod)``, one row per distinct name.
    """
    work_dir(names.sparkSession)
    raw = (
        names.select(F.col(name_col).alias("name"))
        .unionByName(filers.select(F.col("filerName").alias("name")))
        .unionByName(aliases.select(F.col("correct_name").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    keyed = normalize_names(raw, "name").checkpoint()
    master = name_master(filers, keyed).checkpoint()
    mine = names.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    own_keys = keyed.join(mine, "name", "left_semi")
    lookup = alias_lookup(own_keys, aliases, keyed).checkpoint()
    matched = resolve_keys(lookup, master, cutoff)
    per_key = lookup.join(matched, "lookupKey", "left").select(
        "normalizedName",
        "lookupKey",
        F.col("edinetCode").alias("matchedFilerCode"),
        F.col("secCode").alias("matchedSecCode"),
        F.when(
            (F.col("method") == "exact") & F.col("aliased") & (F.col("lookupKey") != F.col("normalizedName")),
            F.lit("manual"),
        )
        .otherwise(F.col("method"))
        .alias("matchMethod"),
    )
    return own_keys.join(per_key, "normalizedName", "left").select(
        F.col("name").alias(name_col), "normalizedName", "lookupKey", "matchedFilerCode", "matchedSecCode", "matchMethod"
    )


def enrich(
    rows: DataFrame,
    name_col: str,
    filers: DataFrame,
    aliases: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """``rows`` with ``matchedFilerCode``, ``matchedSecCode`` and ``matchMethod`` added.

    Every input row is kept, matched or not, including rows with a null name.
    """
    resolved = resolve_names(rows, name_col, filers, aliases, cutoff).select(
        name_col, "matchedFilerCode", "matchedSecCode", "matchMethod"
    )
    return rows.join(resolved, name_col, "left").select(*rows.columns, "matchedFilerCode", "matchedSecCode", "matchMethod")


def pending(rows: DataFrame, enriched: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows whose key is not yet in the enriched table (all rows when there is none)."""
    if enriched is None:
        return rows
    return rows.join(enriched.select(*keys).distinct(), keys, "left_anti").select(*rows.columns)
