"""The corpus jobs over the stored tables of a folder.

Every function takes ``(spark, folder)``, applies one operator to the whole of
its table and returns one row per document or page.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji.llm import alignment, bpe, decontamination, exact_dedup, hard_negatives, language, packing
from kaiji.llm import repeated_passages as passages, simhash, surrogates, token_files, web_archive
from kaiji.llm.common import documents
from kaiji.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(name: str) -> str:
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of near duplicates (3 bits or fewer apart)."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level BPE and decoded again: counts and digests."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(documents(spark, folder).select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words covered by ten-word phrases of the benchmark, and the items they come from."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.contamination(documents(spark, folder).select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["to"] - span["from"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text (the largest id) and the number of copies."""
    return exact_dedup.copy_decisions(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's most probable language from its text, its declared language and its source."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", "source")
    return language.identify(docs, F.col("lang"), F.col("source")).select("doc_id", "language", "probability", "accepted")


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed WARC archives and read back: its record's type, payload length and digest."""
    path = fresh_dir(spark, "web-archives")
    web_archive.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, date="2025-01-01T00:00:00Z")

    def page(name: str) -> Column:
        return F.nullif(F.substring_index(name, web_archive.PAGE_ID, -1), F.lit("")).cast("long")

    return web_archive.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files, written and read back, with a checksum of its ids."""
    return token_files.token_table(documents(spark, folder), tokenizer_text("byte_bpe_50k.json"), end_id=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has: counts and a digest of the rest."""
    found = passages.remove_repeats(documents(spark, folder), window=50)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["to"] - span["from"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with personal data replaced by surrogates, and what was replaced.

    Without a secret ``key`` a random one is drawn, which nobody knows afterwards.
    Pass one to give the same people the same surrogates in several runs.
    """
    key = key or secrets.token_bytes(32)
    return surrogates.checked(surrogates.replace_personal_data(documents(spark, folder).select("doc_id", "text"), key))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector: three for each of its five closest vectors of the same label.

    Components are rounded down to 256ths.  The labels of every seventh vector
    are moved on by one, as labels that do not fit the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.mine(rows, F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 4,096 ids, with a checksum of each piece's ids."""
    cut = packing.pieces(documents(spark, folder), tokenizer_text("word_bpe_49k.json"), end_id=2)
    return packing.pack(cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, with corpus-wide counts of linked ids."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.align_documents(documents(spark, folder), bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), model)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.score(aligned).select(*columns)
