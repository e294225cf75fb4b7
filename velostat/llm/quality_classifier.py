"""A quality classifier on learned subword embeddings.

Every word, pair of words and run of two to four characters owns, by its hash,
one learned vector. A document is the mean of its vectors, and a softmax over
two classes reads that mean. Vectors and output weights are trained together
by stochastic gradient descent on a sample of labelled documents of bounded
size. For scoring, each vector is multiplied with the output weights once, so
a document's log-odds are the mean of one number per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import text_udf, whole_text
from velostat.llm.labels import fold, known_labels, labelled_sample
from velostat.llm.text_hashing import PAD, code_points, hash_words, mix, visible_characters

BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.5
# The classifier is fitted on this many labelled documents at most, whatever
# the size of the corpus.
TRAINING_DOCUMENTS = 3000
# Documents below this probability of good quality are rejected.
THRESHOLD = 0.3
_SAME_WORD = np.uint64(0x5A)


def features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature, and the text it belongs to.

    A pair that says the same word twice counts as "the same word again",
    whatever the word. Even an empty text has the features of its end.
    """
    points, begins = code_points(list(texts))
    place = np.repeat(np.arange(len(texts)), np.diff(begins, append=len(points)))
    runs = points.astype(np.uint64)
    buckets, places = [], []
    value = runs
    for size in range(2, PAD + 2):
        value = value[:-1] * np.uint64(0x100000001B3) + runs[size - 1:]
        buckets.append(mix(value + np.uint64(size)))
        places.append(place[:len(value)])
    words, text = hash_words(points, begins, visible_characters())
    pairs = np.where(words[1:] == words[:-1], _SAME_WORD, words[:-1] * np.uint64(3) + words[1:])
    inside = text[1:] == text[:-1]
    buckets += [words, mix(pairs[inside])]
    places += [text, text[1:][inside]]
    return (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(places)


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 1) -> np.ndarray:
    """The log-odds of good quality that each bucket's vector contributes.

    Without examples of both classes every document gets the share of good
    labels seen, or one half.
    """
    share = (sum(labels) + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return np.full(BUCKETS, np.log(share / (1 - share)), np.float32)
    random = np.random.default_rng(seed)
    documents = []
    for text in texts:
        found, counts = np.unique(features([text])[0], return_counts=True)
        documents.append((found, (counts / counts.sum()).astype(np.float32)))
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(documents)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            found, weights = documents[i]
            mean = weights @ vectors[found]
            odds = np.exp(mean @ output + bias - np.max(mean @ output + bias))
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # A mean passes each vector only its share of the gradient; the factor restores its scale.
            vectors[found] -= (rate * len(found) ** 0.5 * weights)[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]) + (bias[1] - bias[0])


def score(texts: Sequence[str], table: np.ndarray) -> np.ndarray:
    """The probability of good quality of each whole text."""
    if not len(texts):
        return np.zeros(0)
    buckets, places = features(texts)
    sums = np.bincount(places, weights=table[buckets], minlength=len(texts))
    return 1 / (1 + np.exp(-sums / np.bincount(places, minlength=len(texts))))


def with_quality(docs: DataFrame, labels: DataFrame, column: str = "quality_score",
                 held_out_folds: int = 5) -> DataFrame:
    """``docs`` with the probability that each document is of good quality.

    Labels (``doc_id``, ``quality``) teach only through documents outside
    fold 0 of ``held_out_folds``. Null and empty texts are scored too; all
    other columns stay as they are.
    """
    usable = known_labels(labels, "quality").where(fold(held_out_folds) != 0)
    table = docs.sparkSession.sparkContext.broadcast(
        train(*labelled_sample(docs, usable, TRAINING_DOCUMENTS)))
    scored = text_udf(lambda texts: score(texts, table.value), "double")
    return docs.withColumn(column, scored(whole_text(docs)))


def decided(score_column: str) -> Column:
    """1 for documents to keep, 0 for documents to reject."""
    return (F.col(score_column) >= THRESHOLD).cast("int")
