"""Near duplicates in large families of edited copies."""

from velostat.llm import near_duplicates


def test_copies_that_resemble_only_their_original_join_it(spark):
    texts, families = [], []
    for family in range(4):
        original = [f"f{family}w{i}" for i in range(300)]
        first = len(texts)
        texts.append(" ".join(original))
        for i in range(60):
            # Six changed words touch 30 of 296 shingles: 0.82 similar to the original, about 0.7 to other copies.
            words = list(original)
            for k in range(6):
                words[5 + 48 * k + (7 * i + 11 * k) % 40] = f"changed{i}at{k}"
            texts.append(" ".join(words))
        families += [first] * 61
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    assert found == dict(enumerate(families))
