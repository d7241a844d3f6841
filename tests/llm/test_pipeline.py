"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_copies_are_dropped_however_the_table_is_split(spark, tmp_path, monkeypatch):
    texts = [f"{i // 2} " * 3 + f"text{i // 2}" for i in range(40)]
    path, setting = str(tmp_path / "documents"), "spark.sql.files.maxPartitionBytes"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(path)
    before, near_copies = spark.conf.get(setting), corpus_pipeline.near_copies

    def then_split(*args):
        found = near_copies(*args)
        spark.conf.set(setting, "200b")
        return found

    monkeypatch.setattr(corpus_pipeline, "near_copies", then_split)
    try:
        kept = corpus_pipeline.distinct_documents(spark, spark.read.parquet(path), "").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["text"] for r in kept) == sorted(set(texts))
