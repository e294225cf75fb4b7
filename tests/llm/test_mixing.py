"""Mixing: targets against sharing in rounds, whole copies, and sums near the targets."""

import random
from collections import Counter

import pytest

from velostat.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes: dict) -> dict:
    """Share by weight, cut at three times the source's words, and share the excess until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: 1 + i % 3 for i, source in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for source in free:
            target[source] += left * weight[source] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        for source in list(free):
            if target[source] >= 3 * sizes[source]:
                target[source] = 3.0 * sizes[source]
                free.remove(source)
    return target


def test_sources_meet_their_targets_with_whole_copies(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(["word"] * int(rng.lognormvariate(3, 1.2))), rng.choice(["a", "a", "a", "a", "é", "b", None]), "x")
            for i in range(1500)]
    # Odd rows: null and empty texts, one very long text, a source too small for its share, repeated rows.
    docs += [(2000, None, "a", "x"), (2001, "", "empty", "x"), (2002, "long\t" * 30_000, "a", "x"), (2003, "few words", "c", "x"),
             (None, "no id at all", "b", "x"), docs[5], docs[5]]
    rows = mix(spark.createDataFrame(docs, SCHEMA)).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d[0] for d in docs)
    words = Counter()
    for _, text, source, _ in docs:
        words[source] += len((text or "").split())
    want = targets(words)
    source_of = {d[0]: d[2] for d in docs}
    taken = Counter()
    for r in rows:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == words[source] and r["target"] == pytest.approx(want[source])
        assert r["taken"] == 0 if not r["size"] else r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.01 * target + 1
    again = mix(spark.createDataFrame(docs[::-1], SCHEMA).repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_copies_are_right_on_average(spark):
    # Two sources with shares 1 and 2 of the words: each document of the first comes with a chance of two thirds.
    docs = [(i, "w " * (1 + i % 7), "ab"[i % 2], "x") for i in range(4000)]
    rows = mix(spark.createDataFrame(docs, SCHEMA)).collect()
    for size in range(1, 8):
        copies = [r["taken"] / r["size"] for r in rows if r["doc_id"] % 2 == 0 and r["size"] == size]
        assert sum(copies) / len(copies) == pytest.approx(rows[0]["target"] / rows[0]["source_size"]
                                                          if rows[0]["doc_id"] % 2 == 0 else 2 / 3, abs=0.08)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
