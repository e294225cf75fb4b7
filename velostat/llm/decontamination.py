"""Finds benchmark items that leaked into training documents.

The items, in pieces of at most ``PIECE_WORDS`` words, form an inverted index
with BM25 weights. Its terms are pairs of neighbouring words, which unrelated
texts seldom share. Every passage of every document is a query. A piece is
retrieved if the passage reaches ``LEAST_SCORE`` of the score that the piece
itself would reach; block-max WAND finds all such pieces and skips the rest.
An item counts as leaked where the text around the passage also repeats enough
of the item's question and of its answer word for word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import grouped, ids_and_texts, stored
from velostat.llm.text_hashing import mix, word_hashes

PIECE_WORDS = 50
# A passage is twice as long as a piece and begins every PIECE_WORDS words, so
# each piece that a document quotes lies whole in one passage.
PASSAGE_WORDS = 2 * PIECE_WORDS
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
LEAST_SCORE = 0.6
BLOCK = 32
RUN_WORDS = 5
LEAST_OVERLAP = 0.5
# One index holds at most this many items, which bounds what each task keeps
# in memory. More items make more indexes, and each document is held against all,
# one index after the other. Words are weighted by all items together.
ITEMS_PER_INDEX = 20_000


class Frequencies(NamedTuple):
    """In how many pieces the terms of an index occur, in the order of their hashes, among all items."""

    found: np.ndarray
    pieces: int
    mean_words: float


def item_pieces(question: str | None, answer: str | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The words of an item's two parts, and its pieces; too short an item has no pieces."""
    parts = [word_hashes([part or ""])[0] for part in (question, answer)]
    words = np.concatenate(parts)
    return parts, np.array_split(words, -(-len(words) // PIECE_WORDS)) if len(words) >= RUN_WORDS else []


class ItemIndex:
    """A BM25 index of benchmark items, given as (id, question, answer).

    Without ``among``, terms are weighted by these items alone.
    """

    def __init__(self, items: Sequence[tuple[int, str, str]], among: Frequencies | None = None):
        self.items, pieces = [], []
        for item_id, question, answer in items:
            parts, split = item_pieces(question, answer)
            if not split:
                continue
            pieces += [(len(self.items), piece) for piece in split]
            # A question or answer of fewer words than a run makes one run of its own length.
            sizes = [min(RUN_WORDS, len(part)) for part in parts]
            self.items.append((item_id, sum(map(len, parts)), *((n, runs(part, n)) for n, part in zip(sizes, parts))))
        self.piece_items = [item for item, _ in pieces]
        lengths = np.array([len(words) for _, words in pieces], float)
        counted = [np.unique(runs(words, 2), return_counts=True) for _, words in pieces]
        terms = np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)])
        counts = np.concatenate([np.zeros(0), *(c for _, c in counted)])
        owners = np.repeat(np.arange(len(pieces)), [len(t) for t, _ in counted])
        self.terms, at, found = np.unique(terms, return_inverse=True, return_counts=True)
        among = among or Frequencies(found, len(pieces), lengths.sum() / max(1, len(lengths)))
        rarity = np.log(1 + (among.pieces - among.found + 0.5) / (among.found + 0.5))[at]
        relative = lengths[owners] / (among.mean_words or 1)
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative)
        weights = rarity * counts * (SATURATION + 1) / (counts + damping)
        weights /= np.bincount(owners, weights=weights, minlength=len(pieces))[owners]
        order = np.lexsort((owners, at))
        borders = np.concatenate([[0], np.cumsum(found)])
        self.postings = []
        for a, b in zip(borders[:-1], borders[1:]):
            mine = weights[order[a:b]]
            self.postings.append((owners[order[a:b]].tolist(), mine.tolist(),
                                  np.maximum.reduceat(mine, np.arange(0, b - a, BLOCK)).tolist()))
        self.bounds = np.array([max(blocks) for _, _, blocks in self.postings] + [0.0])

    def lookup(self, pairs: np.ndarray) -> np.ndarray:
        """The term number of each pair of words; the number after the last for unknown pairs."""
        at = np.searchsorted(self.terms, pairs)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == pairs[known]
        return np.where(known, at, len(self.terms))

    def search(self, terms: Sequence[int], least: float = LEAST_SCORE) -> list[tuple[int, float]]:
        """All pieces that score at least ``least`` for the distinct ``terms``, by block-max WAND."""
        lists = [[self.postings[t][0][0], 0, self.bounds[t], *self.postings[t]] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda entry: entry[0])
            total, pivot = 0.0, -1
            for i, entry in enumerate(lists):
                total += entry[2]
                if total >= least:
                    pivot = i
                    break
            if pivot < 0:
                return found
            piece = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == piece:
                pivot += 1
            total, border = 0.0, math.inf if pivot + 1 == len(lists) else lists[pivot + 1][0]
            for entry in lists[:pivot + 1]:
                entry[1] = bisect_left(entry[3], piece, entry[1])
                if entry[1] < len(entry[3]):
                    block = entry[1] // BLOCK
                    total += entry[5][block]
                    border = min(border, entry[3][min((block + 1) * BLOCK, len(entry[3])) - 1] + 1)
            target = piece + 1
            if total >= least:
                score = sum(e[4][e[1]] for e in lists[:pivot + 1] if e[1] < len(e[3]) and e[3][e[1]] == piece)
                if score >= least:
                    found.append((piece, score))
            elif border > piece:
                target = border
            for entry in lists[:pivot + 1]:
                entry[1] = bisect_left(entry[3], target, entry[1])
                entry[0] = entry[3][entry[1]] if entry[1] < len(entry[3]) else -1
            lists = [entry for entry in lists if entry[0] >= 0]
        return found


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    value = np.zeros(max(0, len(words) - size + 1) if size else 0, np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(3) + words[k:k + len(value)])
    return value


def overlap(part: tuple[int, np.ndarray], text: np.ndarray) -> float:
    """The share of the runs of a question or answer that the text repeats; 1 without words."""
    size, wanted = part
    return float(np.isin(wanted, runs(text, size)).mean()) if len(wanted) else 1.0


def leaks(words: np.ndarray, index: ItemIndex) -> dict[int, tuple[float, float, float]]:
    """Items leaked into one document: score, question overlap and answer overlap by item number."""
    terms = index.lookup(runs(words, 2))
    sums = np.concatenate([[0.0], np.cumsum(index.bounds[terms])])
    starts = np.arange(0, len(terms), PIECE_WORDS)
    promising = sums[np.minimum(starts + PASSAGE_WORDS, len(terms))] - sums[starts] >= LEAST_SCORE
    found: dict[int, tuple[float, float, float]] = {}
    for start in starts[promising].tolist():
        asked = np.unique(terms[start:start + PASSAGE_WORDS])
        if index.bounds[asked].sum() < LEAST_SCORE:
            continue
        for piece, score in index.search(asked[asked < len(index.terms)].tolist()):
            item = index.piece_items[piece]
            _, size, question, answer = index.items[item]
            near = words[max(0, start - size):start + PASSAGE_WORDS + size]
            overlaps = [overlap(part, near) for part in (question, answer)]
            if min(overlaps) >= LEAST_OVERLAP:
                found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
    return found


def with_parts(benchmark: DataFrame) -> DataFrame:
    """Items given as one ``text``: the last sentence is the answer, what precedes it the question."""
    border = r"(?s)^(.*[.!?])\s+(\S.*)$"
    text = F.coalesce("text", F.lit(""))
    return benchmark.select(
        "item_id", F.when(text.rlike(border), F.regexp_extract(text, border, 1)).otherwise(text).alias("question"),
        F.regexp_extract(text, border, 2).alias("answer"))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``score`` and both overlaps.

    ``items`` has ``item_id``, ``question`` and ``answer``. An item of fewer
    than five words proves nothing and is never reported, and a missing
    question or answer is not asked for. Null and empty texts have no leaks;
    repeated rows are reported each.
    """
    spark = docs.sparkSession
    texts = ids_and_texts(docs)
    shards = -(-items.count() // ITEMS_PER_INDEX)
    result = spark.createDataFrame([], LEAK_SCHEMA)
    if not shards:
        return result
    parts = items.select(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)).cast("int").alias("shard"),
                         "item_id", "question", "answer").distinct()
    counts = stored(term_counts(parts), "item-terms")
    for shard in range(shards):
        rows = parts.where(F.col("shard") == shard).drop("shard").orderBy("item_id", "question", "answer").collect()
        index = spark.sparkContext.broadcast(ItemIndex(rows, frequencies(counts, shard)))
        # Written now, so that only one index at a time takes up memory.
        result = result.unionByName(stored(_leaks_of(texts, index), "leaks"))
        index.unpersist()
    return result


def term_counts(items: DataFrame) -> DataFrame:
    """In how many pieces each term occurs, per shard; a null term stands for all pieces and their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, question, answer in zip(*(column.to_pylist() for column in batch.columns)):
                pieces = item_pieces(question, answer)[1]
                terms = [term for piece in pieces for term in np.unique(runs(piece, 2)).view(np.int64).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * (len(terms) + 1), pa.int32()), pa.array([None, *terms], pa.int64()),
                     pa.array([len(pieces)] + [1] * len(terms), pa.int64()),
                     pa.array([sum(map(len, pieces))] + [0] * len(terms), pa.int64())], ["shard", "term", "pieces", "words"])

    return (items.select("shard", "question", "answer")
            .mapInArrow(count, "shard int, term long, pieces long, words long")
            .groupBy("shard", "term").agg(F.sum("pieces").alias("pieces"), F.sum("words").alias("words")))


def frequencies(counts: DataFrame, shard: int) -> Frequencies:
    """How frequent the terms of one shard are among all items, from ``term_counts``."""
    total = counts.where("term IS NULL").agg(F.sum("pieces").alias("pieces"), F.sum("words").alias("words")).first()
    mine = counts.where((F.col("shard") == shard) & F.col("term").isNotNull()).select("term")
    found = counts.join(mine, "term").groupBy("term").agg(F.sum("pieces").alias("pieces")).toPandas()
    order = np.argsort(found["term"].to_numpy(np.int64).view(np.uint64))
    return Frequencies(found["pieces"].to_numpy(np.int64)[order], total["pieces"], total["words"] / max(1, total["pieces"]))


LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _leaks_of(texts: DataFrame, index) -> DataFrame:
    names = [field.split()[0] for field in LEAK_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            ids, documents = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in grouped(documents):
                words, places = word_hashes(documents[part])
                borders = np.searchsorted(places, np.arange(len(ids[part]) + 1))
                rows = [(doc_id, items.items[item][0], *scores)
                        for doc_id, a, b in zip(ids[part], borders[:-1], borders[1:])
                        for item, scores in leaks(words[a:b], items).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return texts.mapInArrow(find, LEAK_SCHEMA)
