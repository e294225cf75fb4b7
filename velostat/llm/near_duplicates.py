"""Groups of near-duplicate documents by ProbMinHash, banding and verification.

A document is its five-word shingles, weighted by how often each occurs. Two
documents are near duplicates if the probability Jaccard similarity of these
weights is at least 0.8; for texts that repeat no shingle this is the ordinary
Jaccard similarity. A group is everything that chains of such pairs connect.

Signatures come from one random process per shingle. Its arrivals are drawn in
order, at a rate equal to its weight, each for one random slot. A slot keeps
its earliest arrival, and drawing ends once no slot can improve. Equal slots
estimate the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.llm.common import grouped, ids_and_texts, stored
from velostat.llm.components import connected_components
from velostat.llm.text_hashing import mix, word_hashes

WORDS = 5
SIMILARITY = 0.8
SLOTS = 128
# Pairs at the threshold share all slots of at least one band in 998 of 1,000 cases.
BAND_SLOTS = 6
BANDS = SLOTS // BAND_SLOTS
# Within a bucket of at most this many texts, each pair from different groups is compared.
SMALL_BUCKET = 64
# A pair is compared exactly if its signatures agree this much, four standard
# deviations below the threshold.
LEAST_ESTIMATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / SLOTS) ** 0.5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every shingle, and its text. One to four words make a single shingle."""
    words, places = word_hashes(texts)
    size = len(words)
    words = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    places = np.concatenate([places, np.full(WORDS, -1)])
    sums = np.zeros(size, np.uint64)
    for k in range(WORDS):
        same = places[k:size + k] == places[:size]
        sums = sums * np.uint64(0x100000001B3) + np.where(same, words[k:size + k], 0)
    full = places[WORDS - 1:size + WORDS - 1] == places[:size]
    first = np.diff(places[:size], prepend=-1) != 0
    kept = full | first
    return (mix(sums[kept]) >> np.uint64(32)).astype(np.uint32), places[:size][kept]


def signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, number: int) -> np.ndarray:
    """The ProbMinHash signature of each of ``number`` weighted sets, none of them empty."""
    earliest = np.full(number * SLOTS, np.inf)
    chosen = np.zeros(number * SLOTS, np.uint32)
    seeds, times = mix(elements.astype(np.uint64) + _STEP), np.zeros(len(elements))
    drawn, block = 0, 2
    while len(elements):
        steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64)
        random = mix(seeds[:, None] + steps * _STEP)
        waits = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights[:, None]
        arrivals = times[:, None] + np.cumsum(waits, axis=1)
        slots = sets[:, None] * SLOTS + (random & np.uint64(SLOTS - 1)).astype(np.int64)
        np.minimum.at(earliest, slots.ravel(), arrivals.ravel())
        won = arrivals == earliest[slots]
        chosen[slots[won]] = np.broadcast_to(elements[:, None], slots.shape)[won]
        going = arrivals[:, -1] < earliest.reshape(number, SLOTS).max(axis=1)[sets]
        elements, weights, sets, seeds = elements[going], weights[going], sets[going], seeds[going]
        times = arrivals[going, -1]
        drawn, block = drawn + block, min(2 * block, 64)
    return chosen.reshape(number, SLOTS)


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and document."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    grid = signature[:, :BANDS * BAND_SLOTS].reshape(len(signature), BANDS, BAND_SLOTS).astype(np.uint64)
    for k in range(BAND_SLOTS):
        keys = mix(keys * _STEP + grid[:, :, k])
    return keys.view(np.int64)


def similarity(a: bytes, b: bytes) -> float:
    """The exact probability Jaccard similarity of two sorted shingle lists."""
    (x, n), (y, m) = (np.unique(np.frombuffer(s, np.uint32), return_counts=True) for s in (a, b))
    shared, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    if n.max() == m.max() == 1:
        return len(shared) / (len(x) + len(y) - len(shared))
    # For a shingle with weights p and q, all others count max(n/p, m/q). Sorted by
    # n/m, those from the shingle's own ratio on take n/p, and those before it m/q.
    p, q = n[i].astype(float), m[j].astype(float)
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    above = np.cumsum(p[::-1])[::-1] + (n.sum() - p.sum())
    below = np.cumsum(q) - q + (m.sum() - q.sum())
    return float((1 / (above / p + below / q)).sum())


def sketches(docs: DataFrame) -> DataFrame:
    """Per row whose text has words: the text's hash, band keys, signature and sorted shingles."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for part in grouped(texts):
                hashes, places = shingles(texts[part])
                if not len(hashes):
                    continue
                keys = np.sort(places.astype(np.uint64) << np.uint64(32) | hashes)
                found, counts = np.unique(keys, return_counts=True)
                owners, sets = np.unique((found >> np.uint64(32)).astype(np.int64), return_inverse=True)
                signature = signatures(found.astype(np.uint32), counts.astype(float), sets, len(owners))
                raw, ends = keys.astype(np.uint32).tobytes(), np.cumsum(np.bincount(places)[owners]).tolist()
                marks = (signature & np.uint32(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[part][owners]), pa.array(list(bands(signature))),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                    pa.array([raw[4 * a:4 * b] for a, b in zip([0, *ends], ends)], pa.binary())],
                    ["text_id", "bands", "signature", "shingles"])

    return (docs.select("text_id", "text")
            .mapInArrow(sketch, "text_id long, bands array<long>, signature binary, shingles binary"))


@F.pandas_udf(T.BooleanType())
def _signatures_agree(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), SLOTS) for s in (a, b))
    return pd.Series((x == y).mean(axis=1) >= LEAST_ESTIMATE)


@F.pandas_udf(T.BooleanType())
def _texts_agree(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) >= SIMILARITY for x, y in zip(a, b)], dtype=bool)


def _agreeing(pairs: DataFrame, known: DataFrame, column: str, agree) -> DataFrame:
    """Of the pairs (``a``, ``b``), those whose values of ``column`` agree."""
    left = known.select(F.col("text_id").alias("a"), F.col(column).alias("of_a"))
    right = known.select(F.col("text_id").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where(agree("of_a", "of_b")).select("a", "b")


def _that_share_buckets(sketched: DataFrame, members: DataFrame) -> DataFrame:
    """``text_id``, ``signature`` and ``shingles`` of each text among ``members``.

    This is the only time that the sketches of all texts are shuffled. All
    later steps take these, the few that can have near duplicates.
    """
    met = members.select("text_id").distinct()
    return stored(sketched.select("text_id", "signature", "shingles").join(met.hint("merge"), "text_id", "left_semi")
                  .groupBy("text_id").agg(*[F.first(c).alias(c) for c in ("signature", "shingles")]), "candidate-texts")


def _near_duplicates(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Of the pairs (``a``, ``b``) of texts, those that are near duplicates."""
    pairs = stored(pairs.distinct(), "candidates")
    close = stored(_agreeing(pairs, known, "signature", _signatures_agree), "close-pairs")
    return stored(_agreeing(close, known, "shingles", _texts_agree), "links")


def _bucketed(entries: DataFrame) -> DataFrame:
    """Entries of buckets that hold several groups, with the bucket's size and its ``ends``.

    These are a text of two of its groups, and its hub: the text that shares
    its buckets with most others. An original meets more texts than its edited
    copies do, so copies that resemble only the original are compared with it.
    """
    member = F.struct("group", "text_id")
    buckets = stored(entries.groupBy("key").agg(F.min(member).alias("first"), F.max(member).alias("last"),
                                                F.count(F.lit(1)).alias("size"))
                     .where(F.col("first.group") < F.col("last.group")), "buckets")
    members = stored(entries.join(buckets, "key"), "bucket-members")
    reach = members.groupBy("text_id").agg(F.sum("size").alias("reach"))
    hubs = (members.select("key", "group", "text_id").join(reach, "text_id")
            .groupBy("key").agg(F.max_by(member, F.struct("reach", "text_id")).alias("hub")))
    return stored(members.join(hubs, "key").select(*entries.columns, "size", F.array("first", "last", "hub").alias("ends")),
                  "bucket-members")


def _pairs_with_ends(members: DataFrame) -> DataFrame:
    """Each text with the ends of its bucket, where these are of other groups."""
    ends = members.select("group", "text_id", F.explode("ends").alias("end"))
    return (ends.where(F.col("group") != F.col("end.group"))
            .select(F.least("text_id", "end.text_id").alias("a"), F.greatest("text_id", "end.text_id").alias("b")))


def _regrouped(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of each bucket with the groups they belong to by now."""
    return (entries.select("key", "text_id").join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
            .select("text_id", "key", F.coalesce("component", "text_id").alias("group")))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after the links (``a``, ``b``) have joined some of them."""
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _across_groups(entries: DataFrame) -> DataFrame:
    """Every pair of texts that share a key but no group."""
    others = entries.select("key", F.col("text_id").alias("b"), F.col("group").alias("other"))
    return (entries.join(others, "key").where((F.col("text_id") < F.col("b")) & (F.col("group") != F.col("other")))
            .select(F.col("text_id").alias("a"), "b"))


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """Per text: its rarest shingles as ``key``, as many as make up just over 1 - SIMILARITY of its weight.

    The similarity of two texts is at most the weight they share. If it reaches
    SIMILARITY, neither text can have all of these shingles to itself, and as
    all texts rank shingles alike, both have one of them in common.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, group, raw in zip(*(column.to_pylist() for column in batch.columns)):
                found, counts = np.unique(np.frombuffer(raw, np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(found), text_id)), pa.array(np.full(len(found), group)),
                    pa.array(found.astype(np.int64)), pa.array(counts / counts.sum())],
                    ["text_id", "group", "key", "weight"])

    weighed = stored(texts.select("text_id", "group", "shingles")
                     .mapInArrow(weigh, "text_id long, group long, key long, weight double"), "shingles")
    ranked = weighed.join(weighed.groupBy("key").agg(F.count(F.lit(1)).alias("texts")), "key")
    rarer = Window.partitionBy("text_id").orderBy("texts", "key").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("rarer", F.coalesce(F.sum("weight").over(rarer), F.lit(0.0)))
            .where(F.col("rarer") <= 1 - SIMILARITY + 1e-9).select("text_id", "group", "key"))


def grouped_texts(sketched: DataFrame, small: int = SMALL_BUCKET) -> DataFrame:
    """``node`` and ``component`` of every text that has near duplicates.

    Texts that share a band meet in its bucket. First each text is compared
    with up to three texts of its bucket, which joins most near duplicates into
    groups. After that only texts of different groups are compared: every such
    pair in buckets of at most ``small`` texts. Texts of larger buckets that
    still hold several groups are compared if they share one of their rarest
    shingles, as all near duplicates do. A long passage that many texts
    share then makes no pairs.
    """
    members = _bucketed(stored(sketched.select("text_id", F.explode("bands").alias("key")).distinct()
                               .withColumn("group", F.col("text_id")), "bands"))
    known = _that_share_buckets(sketched, members)
    groups = connected_components(_near_duplicates(_pairs_with_ends(members), known))
    # In a bucket of three texts, the first and the last have met all others.
    members = _bucketed(stored(_regrouped(members.where(F.col("size") > 3), groups), "bands"))
    many = members.where(F.col("size") > small)
    pairs = _across_groups(members.where(F.col("size") <= small)).unionByName(_pairs_with_ends(many))
    groups = _merged(groups, _near_duplicates(pairs, known))
    if many.isEmpty():
        return groups
    left = _bucketed(stored(_regrouped(many, groups), "bands")).select("text_id", "group").distinct()
    rare = stored(rarest_shingles(known.join(left, "text_id")), "rarest-shingles")
    return _merged(groups, _near_duplicates(_across_groups(_bucketed(rare)), known))


def text_groups(docs: DataFrame, small: int = SMALL_BUCKET) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_id`` (a hash of the text) and ``component``, equal for near duplicates."""
    texts = ids_and_texts(docs).withColumn("text_id", F.xxhash64("text"))
    component = (grouped_texts(stored(sketches(texts), "sketches"), small)
                 .select(F.col("node").alias("text_id"), "component"))
    return stored(texts.select("doc_id", "text_id").join(component, "text_id", "left")
                  .select("doc_id", "text_id", F.coalesce("component", "text_id").alias("component")), "grouped")


def near_duplicate_groups(docs: DataFrame, small: int = SMALL_BUCKET) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``group_id``, the smallest ``doc_id`` among its near duplicates.

    Equal texts always share a group, also texts without words; a null text
    counts as empty. A text without near duplicates is its own group. Null ids
    never name a group unless all its ids are null.
    """
    grouped_ids = text_groups(docs, small)
    names = stored(grouped_ids.groupBy("component").agg(F.min("doc_id").alias("group_id")), "group-names")
    return grouped_ids.join(names, "component").select("doc_id", "group_id")
