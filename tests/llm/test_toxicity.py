"""Which labelled documents teach the toxicity models."""

import math
import random
import zlib

import pytest

from velostat.llm import toxicity
from velostat.llm.labels import labelled_texts


def test_expressions_of_every_taught_fold_are_learnt(spark, monkeypatch):
    # Made-up texts: "grumblewort" stands for an insult, and only documents of fold 3 and held-out ones have it.
    monkeypatch.setattr(toxicity, "CALIBRATION_DOCUMENTS", 100)
    pick = random.Random(5)
    rows, marks = [], []
    for i in range(2400):
        fold, toxic = zlib.crc32(str(i).encode()) % 4, i % 6 == 0
        words = pick.choices([f"w{k}" for k in range(200)], k=30)
        if toxic:
            words[pick.randrange(30)] = "grumblewort" if fold > 1 else "snarkbottle"
        rows.append((i, " ".join(words)))
        marks.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = toxicity.with_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"), "s").collect()
    held_out = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    right = [(r["s"] >= toxicity.THRESHOLD) == (r["doc_id"] % 6 == 0) for r in held_out]
    assert sum(right) > 0.95 * len(right)


def test_labelled_texts_are_found_however_full_the_bitmap_is(spark):
    docs = spark.createDataFrame([(i if i % 50 else None, f"text {i}") for i in range(2000)] + [(7, "again"), (9, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 3000, 3)] + [(7, 1)], "doc_id long, label int")
    want = sorted((i, f"text {i}", i % 2) for i in range(0, 2000, 3) if i % 50) + [(7, "again", 1), (7, "text 7", 1), (9, "", 1)]
    for bits in (1 << 6, 1 << 20):
        assert sorted(map(tuple, labelled_texts(docs, labels, bits).collect())) == sorted(want)
    assert labelled_texts(docs, labels.where("false")).count() == 0
    assert toxicity.with_toxicity(docs.where("false"), labels.withColumnRenamed("label", "toxic")).count() == 0


def test_every_word_counts_in_both_models(spark):
    """Made-up texts, with the ratios and sums worked out word by word; most words are looked up in the stored table."""
    pick = random.Random(3)
    common, rare = [f"w{k}" for k in range(12)], [f"r{k}" for k in range(300)]
    texts = [" ".join(pick.choices(common + ["calm"] * (i % 3 > 0) + ["snark"] * 2 * (i % 3 == 0), k=9) + pick.choices(rare, k=2))
             for i in range(150)]
    texts += [texts[0], "", "new words only", "snark", "snark snark calm"]
    labelled = range(120)
    follows = {1: set(), 0: set()}
    for i in labelled:
        words = texts[i].split()
        follows[i % 3 == 0] |= set(zip(words, [None, *words]))
    anywhere, either = {w: 0 for t in texts for w in t.split()}, follows[0] | follows[1]
    for word, _ in either:
        anywhere[word] += 1

    def ratio(word):
        chances = []
        for pairs in (follows[1], follows[0]):
            counts = {}
            for w, _ in pairs:
                counts[w] = counts.get(w, 0) + 1
            freed = sum(min(n, toxicity.DISCOUNT) for n in counts.values())
            own = max(counts.get(word, 0) - toxicity.DISCOUNT, 0)
            # A new word has the ratio of the freed masses, as has any word without a count left.
            chances.append((own + freed * (anywhere[word] or 1) / len(either)) / len(pairs))
        return math.log(chances[0] / chances[1])

    ratios = {word: ratio(word) for word in anywhere}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in labelled], "doc_id long, label int")
    table, other = toxicity.log_ratios(toxicity.count_words(docs, labels))
    for size in (2, 1000):
        found = toxicity.evidence(docs, *toxicity.split_words(table, other, size))
        keyed = docs.selectExpr("doc_id", "xxhash64(text) AS text_key").join(found, "text_key").collect()
        assert len(keyed) == len(texts)
        for row in keyed:
            v = [ratios[w] for w in texts[row["doc_id"]].split()]
            want = (max((sum(v[i:i + 2]) / 2 for i in range(len(v))), default=0), sum(v) / max(len(v), 1))
            assert (row["stretch"], row["whole"]) == pytest.approx(want, abs=1e-9)


def test_words_of_ordinary_documents_alone_speak_against_toxicity(spark, monkeypatch):
    # Made-up texts: only "kindly" tells the classes apart, and no toxic document has it.
    monkeypatch.setattr(toxicity, "CALIBRATION_DOCUMENTS", 100)
    pick = random.Random(7)
    rows = []
    for i in range(1600):
        words = pick.choices([f"w{k}" for k in range(100)], k=20)
        if i % 2:
            for at in pick.sample(range(20), 4):
                words[at] = "kindly"
        rows.append((i, " ".join(words), 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), "s").collect()
    right = [(r["s"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert sum(right) > 0.95 * len(right)
