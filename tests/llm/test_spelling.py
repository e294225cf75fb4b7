"""Spelling variants against a brute-force search, on small invented texts."""

import random
import re
import zlib
from collections import Counter

from velostat.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, n long"


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(docs):
    counts = Counter()
    for doc_id, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    stems = ["maison", "Éclair", "garden", "gardens", "aabbcc", "été" * 40, "z" * 70_000]
    texts = []
    for i in range(60):
        words = []
        for _ in range(40):
            word = rng.choice(stems[:6])
            if rng.random() < 0.5:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "é", "c", word[at] * 2]) + word[at + 1:]
            words.append(word)
        texts.append((i, rng.choice([" ", "-", "\n"]).join(words), 1))
    # Odd rows: a null text, an empty one, a null id, repeated rows, very long words, a clashing column.
    docs = texts + [(70, None, 2), (71, "", 2), (None, "garden Garden GARDEN", 2), texts[0], texts[0],
                    (72, f"{stems[6]} {stems[6]} {stems[6]} {stems[6]}y {stems[6]}y {stems[6]}y", 3)]
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == expected(docs) and len(got) > 50


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, "one word only", 1)], SCHEMA)).collect() == []
