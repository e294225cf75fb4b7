"""Toxicity from two Kneser-Ney language models, one per class.

Each model gives the probability of a word in toxic or in ordinary documents.
A word counts as often as it follows different words in the class's documents,
so copies of one document add nothing. A discount is taken off each count, and
the freed mass goes to a distribution that both classes share: how many
different words a word follows anywhere. Words that are rare in both classes,
or new, therefore have the ratio of these masses.

A document is compared under both models per word of text: over each stretch
of ``STRETCH`` words, and over the whole. One insult in a long document then
weighs as much as in a short one. A logistic curve, fitted on labelled
documents that the models have not counted, turns both figures into a
probability.

The models grow with the corpus. The ``COMMON_WORDS`` words that follow the most
different words go to every task, and the ratios of all others are joined to
the texts that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import grouped, ids_and_texts, stored, whole_text
from velostat.llm.labels import FILTER_BITS, fold, known_labels, labelled_texts, slot_bitmap
from velostat.llm.text_hashing import word_hashes

DISCOUNT = 3
STRETCH = 2
COMMON_WORDS = 1 << 18
CALIBRATION_DOCUMENTS = 3000
THRESHOLD = 0.3

TOXIC, ORDINARY = 1, 2


@dataclass(frozen=True)
class CommonWords:
    """What every task knows of the models: log-ratios of toxic to ordinary probability.

    ``words`` are sorted hashes. ``rest`` is a bitmap of all other words with a
    ratio of their own; words in neither have the ratio ``rare``.
    """

    words: np.ndarray
    ratios: np.ndarray
    rare: float
    rest: np.ndarray


def count_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per word: how many different words it follows in toxic, in ordinary and in all labelled documents.

    The start of a text counts as a word. Preceding words are told apart by 32 bits of their hash.
    """
    names = ["word", "before", "classes"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            classes = np.where(np.array(batch.column(1).to_pylist(), np.int64) == 1, TOXIC, ORDINARY).astype(np.int8)
            for part in grouped(texts):
                words, places = word_hashes(texts[part])
                before = np.zeros(len(words), np.int32)
                inside = places[1:] == places[:-1]
                before[1:][inside] = (words[:-1][inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(before), pa.array(classes[part][places])], names)

    found = (labelled_texts(docs, labels).select("text", "label")
             .mapInArrow(pairs, "word long, before int, classes byte")
             .groupBy("word", "before").agg(F.bit_or("classes").alias("classes")))
    return found.groupBy("word").agg(
        F.count_if(F.col("classes").bitwiseAND(F.lit(TOXIC).cast("byte")) != 0).alias("toxic"),
        F.count_if(F.col("classes").bitwiseAND(F.lit(ORDINARY).cast("byte")) != 0).alias("ordinary"),
        F.count(F.lit(1)).alias("contexts"))


def log_ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """``word``, ``ratio`` and ``contexts`` of all words with a ratio of their own, and the ratio that all others have."""
    kinds = ("toxic", "ordinary")
    total = counts.agg(*[F.sum(n).alias(n) for n in (*kinds, "contexts")],
                       *[F.sum(F.least(n, F.lit(DISCOUNT))).alias(f"{n}_freed") for n in kinds]).first()
    if not (total["toxic"] and total["ordinary"]):
        return counts.where("false").select("word", F.lit(0.0).alias("ratio"), "contexts"), 0.0

    def probability(name: str):
        own = F.greatest(F.col(name) - DISCOUNT, F.lit(0))
        return (own + F.col("contexts") * (total[f"{name}_freed"] / total["contexts"])) / total[name]

    rare = math.log(total["toxic_freed"] / total["toxic"] / (total["ordinary_freed"] / total["ordinary"]))
    return (counts.where(F.greatest(*kinds) > DISCOUNT)
            .select("word", F.log(probability("toxic") / probability("ordinary")).alias("ratio"), "contexts")), rare


def split_words(ratios: DataFrame, rare: float, size: int) -> tuple[CommonWords, DataFrame]:
    """The ``size`` commonest words for every task, and the ratios of the rest as a table."""
    common = ratios.orderBy(F.desc("contexts"), "word").limit(size).toPandas()
    rest = ratios.where("false")
    if len(common) == size:
        fewest, last = int(common["contexts"].iloc[-1]), int(common["word"].iloc[-1])
        rest = ratios.where((F.col("contexts") < fewest) | ((F.col("contexts") == fewest) & (F.col("word") > last)))
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return CommonWords(words[order], common["ratio"].to_numpy(float)[order], rare,
                       slot_bitmap(rest, F.pmod("word", F.lit(FILTER_BITS)), FILTER_BITS)), rest


def weigh(texts: Sequence[str], common: CommonWords) -> tuple[np.ndarray, ...]:
    """The log-ratios of ``texts`` as far as the common words tell them.

    Returns arrays ``text``, ``stretch``, ``offset``, ``word``, ``best``, ``total`` and ``words``. Each text has
    a row with ``stretch`` -1: the sum of its most toxic stretch, its sum and its number of words.
    Each word that must be looked up has a row for every stretch it stands in, with that stretch's sum as
    ``best``; such words count as rare in all sums, and their stretches are left out of the text's row.
    """
    words, places = word_hashes(list(texts))
    value = np.full(len(words), common.rare)
    known = np.zeros(len(words), bool)
    if len(common.words):
        at = np.minimum(np.searchsorted(common.words, words), len(common.words) - 1)
        known = common.words[at] == words
        value[known] = common.ratios[at[known]]
    slots = (words % np.uint64(FILTER_BITS)).astype(np.int64)
    sought = ~known & (common.rest[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    sums = np.concatenate([[0.0], np.cumsum(value)])
    ends = np.minimum(np.arange(len(words)) + STRETCH, np.searchsorted(places, places, "right"))
    stretch = sums[ends] - sums[:-1]

    rows = []
    unsure = np.zeros(len(words), bool)
    begins = np.searchsorted(places, np.arange(len(texts)))
    for offset in range(STRETCH):
        at = np.flatnonzero(sought)
        start = at - offset
        at, start = at[start >= begins[places[at]]], start[start >= begins[places[at]]]
        unsure[start] = True
        rows.append((places[at], start - begins[places[at]], np.full(len(at), offset), words[at], stretch[start],
                     np.zeros(len(at)), np.zeros(len(at), np.int64)))
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, places[~unsure], stretch[~unsure])
    none = np.zeros(len(texts), np.int64)
    rows.append((np.arange(len(texts)), none - 1, none, none.astype(np.uint64), best,
                 np.bincount(places, value, len(texts)), np.bincount(places, minlength=len(texts))))
    return tuple(np.concatenate(column) for column in zip(*rows))


def evidence(docs: DataFrame, common: CommonWords, rest: DataFrame) -> DataFrame:
    """Per different text, named by its hash ``text_key``: the mean log-ratio of its most toxic stretch, and of the whole."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    names = ["text_key", "stretch", "offset", "word", "best", "total", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in grouped(texts):
                text, stretch, offset, word, *sums = weigh(texts[part], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part][text]), pa.array(stretch.astype(np.int32)), pa.array(offset.astype(np.int32)),
                     pa.array(word.view(np.int64)), *map(pa.array, sums)], names)

    # Copies of a text give the same rows, of which one stays.
    weighed = stored(
        docs.select(F.xxhash64(whole_text(docs)).alias("text_key"), whole_text(docs))
        .mapInArrow(run, "text_key long, stretch int, offset int, word long, best double, total double, words long")
        .groupBy(*names[:3]).agg(*[F.max(n).alias(n) for n in names[3:]]), "weighed-texts")
    more = F.coalesce(F.col("ratio") - common.rare, F.lit(0.0))
    looked_up = (weighed.where("stretch >= 0").join(rest.select("word", "ratio").hint("merge"), "word", "left")
                 .groupBy("text_key", "stretch")
                 .agg((F.max("best") + F.sum(more)).alias("sum"), F.sum(F.when(F.col("offset") == 0, more)).alias("more"))
                 .groupBy("text_key").agg(F.max("sum").alias("found"), F.sum("more").alias("more")))
    return (weighed.where("stretch < 0").join(looked_up.hint("merge"), "text_key", "left")
            .select("text_key",
                    F.when(F.col("words") > 0, F.greatest("best", "found") / STRETCH).otherwise(0.0).alias("stretch"),
                    F.when(F.col("words") > 0, (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.col("words"))
                    .otherwise(0.0).alias("whole")))


def calibrate(evidences: np.ndarray, labels: Sequence[int]) -> np.ndarray:
    """Weights of a logistic curve over the evidence, by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(evidences)), evidences])
    y, weights = np.array(labels, float), np.zeros(3)
    penalty = np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def with_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity_score",
                  common_words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with the probability that each document is toxic.

    Of four folds of the document ids, fold 2 is held out. Of the labelled
    documents (``doc_id``, ``toxic``) of the others, a sample of fold 3 fits
    the curve, and all the rest teach the language models. Null and empty texts get
    the score of a text that says nothing, repeated rows are scored each, and
    an empty table stays empty. Other columns stay as they are.
    """
    known = known_labels(labels, "toxic").withColumn("fold", fold(4))
    sample = stored(known.where(F.col("fold") == 3).drop("fold")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_DOCUMENTS), "calibration-labels")
    teaching = known.where(F.col("fold").isin(0, 1, 3)).drop("fold").join(F.broadcast(sample), "doc_id", "left_anti")
    taught = ids_and_texts(docs).where(fold(4).isin(0, 1, 3))
    ratios, rare = log_ratios(stored(count_words(taught, teaching), "word-counts"))
    found = stored(evidence(docs, *split_words(ratios, rare, common_words)), "evidence")

    marked = (ids_and_texts(docs).join(F.broadcast(sample), "doc_id").groupBy("doc_id")
              .agg(F.max("text").alias("text"), F.max("label").alias("label"))
              .select("doc_id", "label", F.xxhash64("text").alias("text_key")))
    rows = found.join(F.broadcast(marked), "text_key").orderBy("doc_id").select("stretch", "whole", "label").collect()
    weights = calibrate(np.array([r[:2] for r in rows], float).reshape(-1, 2), [r["label"] for r in rows])

    curve = F.lit(float(weights[0])) + F.col("stretch") * float(weights[1]) + F.col("whole") * float(weights[2])
    score = 1 / (1 + F.exp(-F.greatest(F.least(curve, F.lit(30.0)), F.lit(-30.0))))
    scores = found.select(F.col("text_key").alias("_text_key"), score.alias("_toxicity"))
    # Texts outgrow any broadcast with the corpus, so the plan is the same at every size.
    return (docs.withColumn("_text_key", F.xxhash64(whole_text(docs))).join(scores.hint("merge"), "_text_key", "left")
            .withColumn(column, F.col("_toxicity")).drop("_text_key", "_toxicity"))
