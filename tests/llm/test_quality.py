"""Training of the quality classifier."""

from pyspark.sql import functions as F

from opsight.llm.quality import good_documents, score_quality, train_quality


def test_few_labels_in_a_large_corpus_are_all_used(spark):
    # invented labels: documents with the word "rude" are bad
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words "), "id", F.when(F.col("id") % 2 == 0, F.lit(" rude")).otherwise(F.lit(" kind"))).alias("text"),
        F.lit("en").alias("lang"), F.lit("s").alias("source"))
    labels = docs.where("doc_id < 100").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    scored = score_quality(docs, train_quality(docs, labels, sample_rows=400), 0.5)
    assert scored.where("accepted = (doc_id % 2 = 1)").count() > 19_000


def test_columns_of_the_documents_and_odd_rows_stay(spark):
    # invented labels, all of one class
    rows = [(1, "some words", "en", "s", 7, "x"), (1, "some words", "en", "s", 7, "x"), (2, None, None, None, None, None), (3, "", "en", "s", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int, accepted string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = good_documents(docs, train_quality(docs, labels))
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)
    assert sorted(map(tuple, good_documents(docs, None).collect()), key=repr) == sorted(rows, key=repr)
    assert good_documents(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0
