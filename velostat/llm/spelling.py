"""Spelling variants: words that differ by one letter, each with its most frequent neighbour.

Every word generates the words one edit away. Small Bloom filters, one set per
word length, tell at once that nearly all of these do not exist. Only the few
others travel to the vocabulary, where an exact join removes false alarms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import stored, whole_text

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's form must be this many times as frequent.
DOMINANCE = 2
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
# One in so many distinct runs of a document loses a letter, as typing errors do.
SLIP = 97

# A filter covers at most so many words, at three bytes each.
FILTER_WORDS = 1 << 18
# Filters sent to the tasks at a time: 48 MB at most.
FILTERS_AT_ONCE = 64
WORDS_PER_TASK = 20_000
# Letters handled at a time, which bounds a task's memory whatever the words' length.
CHUNK = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all whole texts, for words long and frequent enough.

    Words are runs of letters, with A-Z in lower case. Documents with a null text have none.
    """
    lowered = F.translate(whole_text(docs), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}"), 0)).alias("run"))
    hashed = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("h"))
    slipped = F.expr("concat(substring(run, 1, int(h % length(run))), substring(run, int(h % length(run)) + 2))")
    words = hashed.select(F.when(F.col("h") % SLIP == 0, slipped).otherwise(F.col("run")).alias("word"))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)))


# --------------------------------------------------------------------------- hashes and filters

def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, BASE)]))[:length]


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes."""
    h = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, one word per row."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


def _bits(h: np.ndarray) -> np.ndarray:
    """Four bits of a 64-bit block, from the low 24 bits of a hash."""
    one, low = np.uint64(1), np.uint64(63)
    return (one << (h & low)) | (one << (h >> np.uint64(6) & low)) | (one << (h >> np.uint64(12) & low)) | (
        one << (h >> np.uint64(18) & low))


def _block(h: np.ndarray, blocks: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _shard(h: np.ndarray, shards: int) -> np.ndarray:
    return (h >> np.uint64(24)) % np.uint64(shards)


def filters(words: DataFrame, shards: dict[int, int]) -> DataFrame:
    """A Bloom filter per word length and shard: ``length``, ``shard`` and its 64-bit blocks as ``bits``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, group in _by_length(batch.column(0).to_pylist()):
                h = _mixed((_codes(group, length) * _powers(length)).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(h), length, np.int32)), pa.array(_shard(h, shards[length]).astype(np.int32)),
                     pa.array(h.view(np.int64))], names=["length", "shard", "h"])

    def build(group):
        h = group["h"].to_numpy().view(np.uint64)
        bits = np.zeros(len(h) * 24 // 64 + 1, np.uint64)
        np.bitwise_or.at(bits, _block(h, len(bits)), _bits(h))
        return group.head(1)[["length", "shard"]].assign(bits=bits.tobytes())

    return (words.select("word").mapInArrow(hashed, "length int, shard int, h long").groupBy("length", "shard")
            .applyInPandas(build, "length int, shard int, bits binary"))


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The words of each length, in groups of about ``CHUNK`` letters."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        step = max(1, CHUNK // length)
        for begin in range(0, len(group), step):
            yield length, group[begin:begin + step]


class EditProbe:
    """Finds edits of words that may exist, given some of the filters."""

    def __init__(self, bits: dict[tuple[int, int], np.ndarray], shards: dict[int, int]):
        self.bits = bits
        self.shards = shards

    def _may_exist(self, sums: np.ndarray, length: int) -> np.ndarray:
        found = np.zeros(sums.shape, bool)
        shards = self.shards.get(length, 0)
        if not shards:
            return found
        h = _mixed(sums)
        for shard in range(shards):
            bits = self.bits.get((length, shard))
            if bits is None:
                continue
            wanted = _bits(h)
            hit = bits[_block(h, len(bits))] & wanted == wanted
            found |= hit if shards == 1 else hit & (_shard(h, shards) == shard)
        return found

    def edits(self, words: list[str], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``words`` and their edits that may exist.

        Insertions are found from the longer word, as its deletions, and of two
        words that differ in one letter, only the one with the smaller letter
        looks for the other. So each pair is found once.
        """
        codes, powers = _codes(words, length), _powers(length)
        terms = codes * powers
        sums = terms.sum(axis=1, dtype=np.uint64)
        # Long words are taken by stretches of letters.
        for begin in range(0, length, CHUNK):
            part = slice(begin, min(length, begin + CHUNK))
            for letter in map(ord, LETTERS):
                swapped = sums[:, None] + (np.uint64(letter) - codes[:, part]) * powers[part]
                row, at = np.nonzero(self._may_exist(swapped, length) & (codes[:, part] < letter))
                if len(row):
                    near = codes[row].astype(np.uint32)
                    near[np.arange(len(row)), at + begin] = letter
                    yield row, near.view(f"<U{length}").ravel()
        if length == 1:
            return
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        shorter = before + (sums[:, None] - before - terms) * INVERSE
        # Of equal letters in a row, deleting the first stands for all.
        first = np.ones(codes.shape, bool)
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, at = np.nonzero(self._may_exist(shorter, length - 1) & first)
        if len(row):
            kept = np.arange(length) != at[:, None]
            near = codes[row].astype(np.uint32)[kept].reshape(-1, length - 1)
            yield row, np.ascontiguousarray(near).view(f"<U{length - 1}").ravel()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` (``word``, ``n``) one edit apart, in both directions."""
    spark = words.sparkSession
    # One row per word length reaches the driver.
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    shards = {length: -(-count // FILTER_WORDS) for length, count in sizes.items()}
    spread = words.repartition(max(1, -(-sum(sizes.values()) // WORDS_PER_TASK)))
    built = stored(filters(words, shards), "filters")
    keys = sorted((length, shard) for length, count in shards.items() for shard in range(count))
    likely = None
    for begin in range(0, len(keys), FILTERS_AT_ONCE):
        some = keys[begin:begin + FILTERS_AT_ONCE]
        wanted = F.struct("length", "shard").between(*[F.struct(F.lit(a), F.lit(b)) for a, b in (some[0], some[-1])])
        bits = {(r["length"], r["shard"]): np.frombuffer(r["bits"], np.uint64) for r in built.where(wanted).collect()}
        sent = spark.sparkContext.broadcast(bits)

        def probe(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            search = EditProbe(sent.value, shards)
            for batch in batches:
                counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
                for length, group in _by_length(list(counts)):
                    for row, near in search.edits(group, length):
                        found = [group[r] for r in row]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found), pa.array([counts[w] for w in found]), pa.array(near.tolist())],
                            names=["word", "n", "near"])

        part = stored(spread.mapInArrow(probe, "word string, n long, near string"), "edits")
        sent.destroy()
        likely = part if likely is None else likely.unionByName(part)
    if likely is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from ``word`` to ``form`` end.

    Every round doubles the steps taken. Counts at least double from a word to
    its form, so there are no circles and few rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        farther = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = farther.select("word", "root")
        if farther.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (``doc_id``, ``text``) with its neighbours and its usual spelling.

    Columns: ``word``, its count ``n``, ``n_near`` words one edit away, its
    ``form`` (the most frequent of these, if at least ``DOMINANCE`` times as
    frequent; of equals, the first in code point order) with its count
    ``form_n``, and the ``root`` that the forms lead to, or the word itself.
    Without texts there are no words. Repeated rows count each.
    """
    words = stored(vocabulary(docs), "words")
    nearest = (near_words(words).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    known = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.order")).alias("form_n"))
    has_form = F.coalesce(F.col("form_n") >= DOMINANCE * F.col("n"), F.lit(False))
    known = stored(known.select("word", "n", "n_near", *[F.when(has_form, F.col(c)).alias(c) for c in ("form", "form_n")]),
                   "neighbours")
    return known.join(roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
