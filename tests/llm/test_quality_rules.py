"""The comparison with trusted text covers every trusted document."""

from pyspark.sql import functions as F

from velostat.llm import quality_rules


def test_a_corpus_of_trusted_documents_equals_its_trusted_text(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.with_rules(docs, labels).where("score != 0").count() == 0
