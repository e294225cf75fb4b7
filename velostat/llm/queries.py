"""Every corpus operator applied to its whole table: ``fn(spark, folder) -> DataFrame``.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Token ids appear here as checksums of little-endian
unsigned 32-bit integers; the operators themselves return the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import (decontamination, mixing, near_duplicates, packing, quality_classifier, quality_rules, secret_scan,
                          spelling, token_counts, token_files, toxicity, warc, whitening)
from velostat.llm.common import read_table
from velostat.llm.encoding import tokenizer_path
from velostat.llm.labels import fold
from velostat.session import fresh_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Texts with more tokens than this exceed a common context window.
TOKEN_LIMIT = 2048


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark items, with the items they quote."""
    items = decontamination.with_parts(read_table(spark, folder, "benchmark"))
    return decontamination.leaked_items(read_table(spark, folder, "documents"), items)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and describes each document as read back from them."""
    files = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), files)
    return (token_files.read_token_files(spark, files)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned probability that each document is of good quality."""
    scored = quality_classifier.with_quality(read_table(spark, folder, "documents").select("doc_id", "text"),
                                             read_table(spark, folder, "labels"), "score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), "found")
    return found.select("doc_id", "found.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context window."""
    counted = token_counts.with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"),
                                             tokenizer_path(WORD_TOKENIZER))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "token_counts.n_tokens", (F.col("token_counts.n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages as deduplicated archives and describes each record as read back from them."""
    archives = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return (warc.read_archives(spark, archives)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    scored = toxicity.with_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "labels"), "score")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it resembles trusted text."""
    return quality_rules.with_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the corpus with its usual spelling."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with fixed shares per source takes."""
    return mixing.mix(read_table(spark, folder, "documents"))
