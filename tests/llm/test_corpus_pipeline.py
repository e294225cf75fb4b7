"""Stages of the corpus pipeline keep every different document."""

import corpus_pipeline


def test_documents_that_share_an_id_or_have_none_stay(spark, data_dir):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d")), (3, text("e")),
            (9, text("e") + " more"), (3, text("e")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:4]) | {rows[5]} and kept.count() == 5
    quote = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").orderBy("item_id").first()["text"]
    docs = spark.createDataFrame([*rows[:4], (None, quote), (7, quote)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, f"{data_dir}/sf0.01").collect()
    assert sorted(r["text"] for r in left) == sorted(r[1] for r in rows[:4])
