"""Rules for text quality, and a comparison with trusted text, in built-in functions only.

Every word gives two character n-grams: how it begins and how it ends, signs
included. Hashed into ``BUCKETS``, they are counted in the whole corpus and in
all trusted documents. A document's score is the mean log-ratio of both
frequencies over its n-grams: text like the trusted text scores near or above
0, text that fits only the raw corpus far below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import whole_text
from velostat.llm.labels import known_labels

BUCKETS = 1 << 14
GRAM = 3
LEAST_SCORE = -0.35
LEAST_WORDS = 20
WINDOW = 8
# Percent of the words.
MOST_REPEATED = 30
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _begin_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("<"), F.substring(word, 1, GRAM)), F.lit(BUCKETS)).cast("int")


def _end_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(">"), F.substring(word, -GRAM, GRAM)), F.lit(BUCKETS)).cast("int")


def gram_counts(docs: DataFrame) -> dict[int, int]:
    """How often each bucket's n-grams occur in the whole texts of ``docs``."""
    words = docs.select(F.explode(_words(whole_text(docs))).alias("word"))
    grams = words.select(F.explode(F.array(_begin_bucket(F.col("word")), _end_bucket(F.col("word")))).alias("bucket"))
    return {r["bucket"]: r["count"] for r in grams.groupBy("bucket").count().collect()}


def log_ratios(trusted: dict[int, int], raw: dict[int, int]) -> list[float]:
    """Per bucket: the log of its share in trusted text over its share in the corpus, one count added to each."""
    sizes = [sum(counts.values()) + BUCKETS for counts in (trusted, raw)]
    return [math.log((trusted.get(b, 0) + 1) / sizes[0] * sizes[1] / (raw.get(b, 0) + 1)) for b in range(BUCKETS)]


def _with_repeated_words(docs: DataFrame, words: str, column: str) -> DataFrame:
    """Add how many words lie in a window of ``WINDOW`` words that occurs twice or more in the text.

    Equal windows stand side by side once sorted; the places of those with an
    equal neighbour then add up to the words they cover. Only texts that
    repeat a window are sorted.
    """
    return (docs.withColumn("_windows", F.expr(f"""
                CASE WHEN size({words}) >= {WINDOW} THEN transform(sequence(1, size({words}) - {WINDOW - 1}),
                    i -> xxhash64(slice({words}, i, {WINDOW}))) ELSE array() END"""))
            .withColumn("_sorted", F.expr("""
                CASE WHEN size(array_distinct(_windows)) < size(_windows)
                THEN array_sort(transform(_windows, (w, i) -> struct(w AS w, i AS i))) END"""))
            .withColumn("_places", F.expr("""
                array_sort(array_distinct(flatten(zip_with(_sorted, slice(_sorted, 2, size(_sorted)),
                    (a, b) -> CASE WHEN a.w = b.w THEN array(a.i, b.i) ELSE array() END))))"""))
            .withColumn(column, F.expr(f"""
                coalesce(aggregate(_places, struct(0 AS upto, 0L AS total),
                    (a, i) -> struct(i + {WINDOW} AS upto, a.total + i + {WINDOW} - greatest(i, a.upto) AS total),
                    a -> a.total), 0L)"""))
            .drop("_windows", "_sorted", "_places"))


def with_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` with each document's measures, its score and whether it is kept.

    Trusted documents are those that ``labels`` (``doc_id``, ``quality``) marks
    1. A document fails the fixed rules with fewer than ``LEAST_WORDS`` words,
    or if more than ``MOST_REPEATED`` percent of them lie in repeated windows; of the
    others, those that score below ``LEAST_SCORE`` go. Null and empty texts
    have no words and fail. Repeated rows are judged each.
    """
    trusted = known_labels(labels, "quality").where("label = 1").select("doc_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(docs))
    # Labels outgrow any broadcast with the corpus, so the plan is the same at every size.
    ratios = log_ratios(gram_counts(texts.join(trusted.hint("merge"), "doc_id")), gram_counts(texts))
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    measured = texts.select(
        "doc_id", _words(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    measured = measured.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate("words", F.lit(0.0), lambda total, word: total
                    + F.get(table, _begin_bucket(word)) + F.get(table, _end_bucket(word))).alias("ratio"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > MOST_REPEATED * F.col("n_words"))
    return (_with_repeated_words(measured, "words", "n_repeat_words")
            .withColumn("score", F.col("ratio") / F.greatest(F.lit(1), 2 * F.col("n_words")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "score"))
