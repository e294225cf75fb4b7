"""Leaks are scored alike, however many indexes hold the items."""

import random

from velostat.llm import decontamination


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    # Made-up items; odd ones share most of their words, so that rarity matters.
    pick = random.Random(6)
    words = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(pick.choices(words[:20] if i % 2 else words, k=pick.randrange(3, 90))), pick.choice(words))
            for i in range(60)] + [(60, None, None), (61, "", "short")]
    items = spark.createDataFrame(rows, "item_id long, question string, answer string")
    texts = [(i, f"{' '.join(pick.choices(words, k=70))} {question} {answer} {' '.join(pick.choices(words, k=70))}")
             for i, question, answer in rows[:60]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def found():
        return {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in decontamination.leaked_items(docs, items).collect()}

    one = found()
    assert {(i, i) for i, question, _ in rows[:60] if len(question.split()) >= 4} <= set(one)
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 25)
    assert found() == one
