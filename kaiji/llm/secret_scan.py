"""Scan for secrets with a random forest that removes false positives.

Every run of at least ``MIN_LENGTH`` key-like characters is a candidate, and so is
a value of any length that is assigned to a key-like name or quoted after it.  The
forest judges it by its length, the changes between letters and digits in it,
how much of it common letter groups cover, the path of its document and the
words next to it.  It is trained from findings that people have labelled.

All steps are Spark SQL expressions and Spark's own random forest.

Defined results for odd input: null and empty texts have no candidates; a null
path is an empty one; findings are never dropped, only judged; with no labels,
or labels of one kind only, every candidate keeps the probability 1 (or 0 if all
labels are false); repeated rows give repeated findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 20
CONTEXT = 60
MAX_LABELLED = 20_000
TREES, DEPTH, SEED = 40, 6, 7

# Letter groups that are common in European languages.
LETTER_GROUPS = "tion|ment|ing|the|and|ent|ion|her|for|tha|ter|hat|ere|ate|his|con|res|ver|all|ons|sch|ein|che|die|der|und|que|les|est|los|con|par|th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce|li|ch|ll|be|ma|si|om|ur"
SECRET_WORDS = r"token|secret|passw|pwd|api.?key|auth|credential|private|bearer|access.?key"
KEY_NAME = rf"(?i:{SECRET_WORDS})[\w.-]{{0,20}}[\"'`]?\s{{0,2}}"
SCHEME = r"(?i:bearer|basic|token)\s"
# Each first looks at one character before, which rules out most places cheaply.
QUOTED = rf"(?<=[\"'`])(?<={KEY_NAME}(?:[:=]{{1,2}}>?\s{{0,2}}|(?<=\s))[\"'`])[^\"'`\r\n]+(?=[\"'`])"
ASSIGNED = rf"(?<=[:=>\s])(?<={KEY_NAME}[:=]{{1,2}}>?\s{{0,2}}(?:{SCHEME})?)(?!{SCHEME})[^\s\"'`<>:=][^\s\"'`<>]*(?<![.,;:)])"
CANDIDATE = rf"{QUOTED}|{ASSIGNED}|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}+={{0,2}}"
HARMLESS_WORDS = r"sha-?\d|commit|checksum|digest|hash|md5|uuid|etag|revision|version|example|sample|dummy"
TEST_PATHS = r"(^|[/_.-])(tests?|examples?|samples?|fixtures?|docs?|mocks?)([/_.-]|$)"


def candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """``(doc_id, number, candidate, before, after, path)``: every candidate with up to 60 characters around it."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.coalesce(path if path is not None else F.lit(""), F.lit("")).alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"),
        text.alias("text"),
    ).filter(F.size("found") > 0)
    # The texts between the candidates are one more than the candidates.
    between = found.withColumn("between", F.split("text", CANDIDATE, -1)).select("doc_id", "path", "between", F.posexplode("found").alias("number", "candidate"))
    return between.select(
        "doc_id",
        "number",
        "candidate",
        F.right(F.get("between", F.col("number")), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("between", F.col("number") + 1), F.lit(CONTEXT)).alias("after"),
        "path",
    )


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    length = F.length("candidate")
    lower, before = F.lower("candidate"), F.lower("before")

    def share(pattern: str, of: Column = F.col("candidate")) -> Column:
        return (length - F.length(F.regexp_replace(of, pattern, ""))) / length

    def has(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    return {
        "length": length.cast("double"),
        "letter_digit_changes": F.regexp_count("candidate", F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) / length,
        "case_changes": F.regexp_count("candidate", F.lit("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / length,
        "digits": share("[0-9]"),
        "separators": share("[/_-]"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "dictionary": share(LETTER_GROUPS, lower),
        "hex": has(lower, "^[0-9a-f]+$"),
        "assigned": has(before, r"[=:]\s*[\"'`]?$"),
        "quoted": has(F.col("after"), "^[\"'`]"),
        "secret_word": has(before, SECRET_WORDS),
        "harmless_word": has(before, HARMLESS_WORDS),
        "test_path": has(F.lower("path"), TEST_PATHS),
    }


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with a column ``probability`` of being a secret.

    ``labelled`` has the columns of ``candidates`` and ``label`` (1 for a secret,
    0 for a false positive).  At most ``MAX_LABELLED`` of its rows, picked by
    hash, are used.
    """
    names = list(features())
    rows = labelled.filter("label is not null").withColumns(features()).select(*names, F.col("label").cast("double"), F.xxhash64("candidate", "before").alias("pick"))
    rows = rows.orderBy("pick").limit(MAX_LABELLED).cache()
    labels = [row.label for row in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return found.withColumn("probability", F.lit(labels[0] if labels else 1.0))
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(assemble.transform(rows))
    rows.unpersist()
    judged = forest.transform(assemble.transform(found.withColumns(features())))
    return judged.select(*found.columns, vector_to_array("probability")[1].alias("probability"))


def scan(docs: DataFrame, labelled: DataFrame, path: Column | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its probability; the candidate itself only as a digest and its first characters."""
    judged = judge(candidates(docs, path), labelled)
    return judged.select(
        "doc_id",
        "number",
        F.left("candidate", F.lit(4)).alias("starts_with"),
        F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"),
        "probability",
        (F.col("probability") >= 0.5).alias("is_secret"),
    )
