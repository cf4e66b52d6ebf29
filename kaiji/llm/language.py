"""Language identification by fusing text, declared language, address and host.

Each document's languages are weighed by Bayes' rule in logarithms:

* the text's likelihood under a model of byte trigrams per language, counted
  over all documents with a declared language;
* the declared markup language, which is right with a stated probability;
* a prior for the document's host.  Hosts are smoothed towards their address
  suffix, suffixes towards the whole corpus, in proportion to what is known of
  each, so a host with few pages borrows from its surroundings.

Next to the languages stands an unknown one, for noise and for languages without
a model.  It is as likely as a text at the lower limit of the language that fits
best.  The limit lies halfway between what trigrams of that language reach when
each is left out of its own count, and what random trigrams reach.

Counts are grouped aggregations over all rows.  Every declared language has a
model of 65,536 trigram cells.  Documents meet the models in blocks of
``BLOCK_LANGUAGES``, and carry their best language and the sum of all weights from
block to block, so memory doesn't grow with the number of languages; hosts are
joined, never gathered.  Declared tags count by their base language: ``en-US``,
``en_GB`` and ``EN`` are ``en``.

Defined results for odd input: a text without letters or with fewer than
``MIN_LETTERS`` letters has no language of its own and is judged by the other
evidence; with no evidence at all (no text, nothing declared, host unknown) the
language is null and the document is not kept; an empty tag and the tags for no
certain language (``NO_LANGUAGE``) count as not declared, as do tags that are no
language code (two or three letters); with no declared language in the table every language is
null and every document with text is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji.llm.common import free_name, slices, utf8
from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

CELLS = 1 << 16
BLOCK_LANGUAGES = 128
NO_LANGUAGE = ["", "und", "mul", "mis", "zxx"]
MIN_LETTERS = 3
DECLARED_IS_RIGHT = 0.9
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 100.0
# Neighbouring trigrams overlap, so each counts as a third of an observation.
TRIGRAM_WEIGHT = 1 / 3
MIN_PROBABILITY = 0.5
# Documents expected to be in no known language, and how much better than chance a language must tell its trigrams.
UNKNOWN_SHARE, BETTER_THAN_CHANCE = 0.01, 1.5

# Bytes that are no letters (ASCII space, digits, signs) become one separator; A-Z are lower-cased.
LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


@dataclass
class TextModel:
    languages: list[str]
    weights: np.ndarray  # cells x languages, logarithms
    limits: np.ndarray  # the least mean of a text's weights, per language


def trigrams(text: bytes) -> np.ndarray:
    """The cells of a text's byte trigrams, runs of other signs taken as one space."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    code = (letters[:-2] * 0x9E3779B1 + letters[1:-1] * 0x85EBCA6B + letters[2:] * 0xC2B2AE35) & 0xFFFFFFFF
    return (code ^ (code >> 15)) % CELLS


def text_model(docs: DataFrame, languages: list[str]) -> TextModel:
    """Trigram counts per declared language over all documents ``(text, declared)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), CELLS), np.int64)
        number = {language: row for row, language in enumerate(languages)}
        for batch in slices(batches):
            for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                counts[number[language]] += np.bincount(trigrams(text), minlength=CELLS)
        row, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int32()), pa.array(cell, pa.int32()), pa.array(counts[row, cell], pa.int64())], names=["row", "cell", "n"]
        )

    known = docs.select("text", "declared").filter(F.col("declared").isin(languages))
    totals = np.ones((CELLS, len(languages)))
    sums = known.mapInArrow(count, "row int, cell int, n long").groupBy("row", "cell").agg(F.sum("n").alias("n")).toArrow()
    totals[sums["cell"].to_numpy(), sums["row"].to_numpy()] += sums["n"].to_numpy()
    weights, seen = np.log(totals / totals.sum(axis=0)), totals - 1
    # Without itself, a trigram seen n times keeps the weight of n - 1.
    held_out = (seen * np.log(np.maximum(seen, 1))).sum(axis=0) / np.maximum(seen.sum(axis=0), 1) - np.log(totals.sum(axis=0))
    limits = np.maximum((held_out + weights.mean(axis=0)) / 2, np.log(BETTER_THAN_CHANCE / CELLS))
    return TextModel(languages, weights.astype(np.float32), limits)


def base_language(tag: Column) -> Column:
    """The language of a tag without region, script or encoding, in lower case; null for none."""
    base = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?:[-_.,;@\s]|$)", 1)
    return F.when(~base.isin(NO_LANGUAGE), base)


def weigh(stated: str, prior: str, model: TextModel, count: int) -> Column:
    """The best language of ``model`` and the logarithms of its, all its languages' and the unknown language's weight.

    ``stated`` and ``prior`` name the columns of the declared language and of the
    host's prior; ``count`` is the number of languages in all models.  Without any
    evidence the language is null.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("language string, best double, total double, unknown double")
    def fuse(texts: pd.Series, declared: pd.Series, priors: pd.Series) -> pd.DataFrame:
        model, found = shared.value, []
        number = {language: row for row, language in enumerate(model.languages)}
        wrong = np.log((1 - DECLARED_IS_RIGHT) / max(1, count - 1))
        for text, language, prior in zip(texts, declared, priors):
            cells = trigrams((text or "").encode())
            if len(cells) < MIN_LETTERS:
                cells = cells[:0]
            if not len(cells) and language is None and prior is None:
                found.append((None, 0.0, 0.0, 0.0))
                continue
            weights = np.full(len(number), -np.log(count)) if prior is None else np.log(prior)
            unknown = np.log(UNKNOWN_SHARE)
            if language is not None:
                weights += np.where(np.arange(len(number)) == number.get(language), np.log(DECLARED_IS_RIGHT), wrong)
                unknown -= np.log(count)
            for start in range(0, len(cells), CELLS):
                weights += TRIGRAM_WEIGHT * model.weights[cells[start : start + CELLS]].sum(axis=0)
            best = int(weights.argmax())
            unknown += TRIGRAM_WEIGHT * len(cells) * model.limits[best]
            found.append((model.languages[best], weights[best], np.logaddexp.reduce(weights), unknown))
        return pd.DataFrame(found, columns=["language", "best", "total", "unknown"])

    return fuse("text", stated, prior)


def joined(one: Column, other: Column) -> Column:
    """The results of ``weigh`` for two blocks of languages as one."""
    total = F.greatest(one["total"], other["total"]) + F.log1p(F.exp(-F.abs(one["total"] - other["total"])))
    return F.when(one["best"] >= other["best"], one).otherwise(other).withField("total", total)


def suffix_of(host: Column) -> Column:
    """The last label of a host name with dots (its top-level domain), else an empty text."""
    return F.when(F.instr(host, ".") > 0, F.element_at(F.split(host, r"\."), -1)).otherwise("")


def host_priors(evidence: DataFrame, languages: list[str], shares: list[float]) -> DataFrame:
    """``(host, prior)``: smoothed shares of the declared languages, an array in the order of ``languages``.

    ``shares`` are those of the whole corpus.
    """
    counts = [F.count_if(F.col("declared") == language) for language in languages]
    hosts = evidence.filter("host is not null").groupBy("host").agg(F.array(*counts).alias("n"), F.count("declared").alias("all_n"))
    hosts = hosts.withColumn("suffix", suffix_of(F.col("host")))
    sums = F.array(*[F.sum(F.col("n")[i]) for i in range(len(languages))])
    suffixes = hosts.groupBy("suffix").agg(sums.alias("suffix_n"), F.sum("all_n").alias("all_suffix_n"))

    def smooth(own: str, total: str, weight: float, above: Column) -> Column:
        return F.zip_with(own, above, lambda n, p: (n + weight * p) / (F.col(total) + weight))

    corpus_p = F.array(*[F.lit(share) for share in shares])
    suffixes = suffixes.select("suffix", smooth("suffix_n", "all_suffix_n", SUFFIX_WEIGHT, corpus_p).alias("suffix_p"))
    return hosts.join(suffixes, "suffix").select("host", smooth("n", "all_n", HOST_WEIGHT, F.col("suffix_p")).alias("prior"))


def identify(docs: DataFrame, declared: Column, host: Column, block_languages: int = BLOCK_LANGUAGES) -> DataFrame:
    """``docs`` with ``language``, ``probability`` and ``accepted``.

    ``declared`` is the language the markup states and ``host`` the address's
    host, either may be null.  ``language`` is the best of the known languages; a
    document is accepted when it has at least ``MIN_PROBABILITY``, beside the other
    languages and the unknown one.  The three replace columns of those names.
    """
    evidence = docs.select("text", base_language(declared).alias("declared"), host.alias("host"))
    counts = {row.declared: row.n for row in evidence.filter("declared is not null").groupBy("declared").agg(F.count("*").alias("n")).collect()}
    languages, whole = sorted(counts), sum(counts.values())
    out = [c for c in docs.columns if c not in ("language", "probability", "accepted")]
    if not languages:
        return docs.select(*out, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), (F.length(F.trim("text")) > 0).alias("accepted"))
    names = {name: free_name(docs, name) for name in ("prior", "known_host", "own_host", "stated", "weighed")}
    weighed = F.col(names["weighed"])
    known = docs.withColumns({names["stated"]: base_language(declared), names["own_host"]: host})
    for start in range(0, len(languages), block_languages):
        block = languages[start : start + block_languages]
        # Stored first: Spark then knows the table's size, and leaves the texts in place if it can be broadcast.
        priors = stored(host_priors(evidence, block, [(counts[one] + 1) / (whole + len(languages)) for one in block]), "host-priors")
        priors = priors.select(F.col("host").alias(names["known_host"]), F.col("prior").alias(names["prior"]))
        new = weigh(names["stated"], names["prior"], text_model(evidence, block), len(languages))
        if start:
            # Stored, so that a task never holds the models of two blocks.
            known = stored(known, "weighed-languages")
            new = joined(weighed, new)
        known = known.join(priors, F.col(names["own_host"]) == F.col(names["known_host"]), "left")
        known = known.withColumn(names["weighed"], new).drop(names["known_host"], names["prior"])
    # Held against the larger of the two, so that neither power overflows.
    most = F.greatest(weighed["total"], weighed["unknown"])
    probability = F.exp(weighed["best"] - most) / (F.exp(weighed["total"] - most) + F.exp(weighed["unknown"] - most))
    return (
        known.select(*out, weighed["language"].alias("language"), F.when(weighed["language"].isNotNull(), probability).alias("probability"))
        .withColumn("accepted", F.coalesce(F.col("probability") >= MIN_PROBABILITY, F.lit(False)))
    )


def keep_identified(docs: DataFrame, declared: Column, host: Column) -> DataFrame:
    """``docs`` without the documents whose language can't be told, all columns kept."""
    names = ("language", "probability", "accepted")
    renamed = docs.select(F.struct("*").alias("row"), "text", declared.alias("declared"), host.alias("host"))
    return identify(renamed, F.col("declared"), F.col("host")).filter("accepted").drop(*names).select("row.*")
