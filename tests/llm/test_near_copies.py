"""Near copies among texts that are nearly near copies."""

from pyspark.sql import functions as F

from opsight.llm import near_copies as module
from opsight.llm.near_copies import near_copies


def test_near_copies_within_a_family_of_one_template(spark):
    # texts 2k and 2k + 1 share 178 of 222 words (0.802), all others 172 of 228 (0.754)
    template = [f"t{i}" for i in range(172)]
    texts = [" ".join([*template, *[f"p{i // 2}.{k}" for k in range(6)], *[f"o{i}.{k}" for k in range(22)]]) for i in range(240)]
    found = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1).collect()}
    assert found == {i: i - i % 2 for i in range(240)}


def test_python_gets_few_texts_at_a_time(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, signed = spark.conf.get(name), module.signed

    def with_batch_sizes(docs, shingle_words):
        size = F.pandas_udf(lambda texts: texts * 0 + len(texts), "long")
        sizes = docs.coalesce(1).select(size(F.length("text").cast("long")).alias("n")).agg(F.max("n")).first()[0]
        assert sizes == module.BATCH_ROWS
        return signed(docs, shingle_words)

    monkeypatch.setattr(module, "signed", with_batch_sizes)
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert near_copies(docs).where("kept").count() == 2500
    assert spark.conf.get(name) == before
