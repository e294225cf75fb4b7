"""Prepares a text corpus for training: filter, deduplicate, decontaminate, clean and pack.

Each stage takes the documents that the stage before it kept, and returns
documents with the same columns; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import decontamination, near_duplicates, packing, quality_classifier, secret_scan
from velostat.llm.common import read_table, stored, whole_text
from velostat.llm.encoding import tokenizer_path
from velostat.llm.queries import WORD_TOKENIZER


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_classifier.with_quality(docs, read_table(spark, folder, "labels"), "_quality_score")
    return scored.where(F.col("_quality_score") >= quality_classifier.THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Documents without an id come last, and of different texts that share the
    id, the one whose hash is smallest stays. Different documents all stay,
    whatever their ids.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    leaders = (near_duplicates.text_groups(docs).groupBy("component").agg(F.min(rank).alias("first"))
               .select(F.col("first.doc_id").alias("_leader"), F.col("first.text_id").alias("_text_id")))
    texts = docs.withColumn("_text_id", F.xxhash64(whole_text(docs)))
    return (texts.join(leaders, (texts["_text_id"] == leaders["_text_id"])
                       & texts["doc_id"].cast("long").eqNullSafe(leaders["_leader"]), "left_semi")
            .dropDuplicates(["_text_id"]).drop("_text_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item with its answer.

    They are told by their texts, as different documents can share an id or have none.
    """
    items = decontamination.with_parts(read_table(spark, folder, "benchmark"))
    texts = docs.select(F.xxhash64(whole_text(docs)).alias("doc_id"), "text")
    leaked = stored(decontamination.leaked_items(texts, items).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(whole_text(docs)) == leaked["_leaked"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    return packing.pack(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
