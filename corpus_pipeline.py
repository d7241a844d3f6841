"""Prepares the documents table for training: filters, de-duplicates, cleans and encodes it.

Each stage takes (spark, docs, tables_dir) and returns documents with the same columns; the
last one returns their token ids. ``run`` stores what each stage keeps, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.contamination import without_benchmark
from opsight.llm.near_copies import near_copies
from opsight.llm.pieces import encoded_texts, read_model
from opsight.llm.quality import good_documents as accepted_documents
from opsight.llm.quality import train_quality
from opsight.llm.secret_scan import redact_secrets
from opsight.llm.tables import corpus_table, free_name, if_small, stored
from opsight.session import fresh_path
from opsight.sources.tables import write_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, corpus_table(spark, tables_dir, "labels"))
    return accepted_documents(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without words are all kept.

    Rows are told apart by numbers, as ids may be null or repeat. These are stored, as another
    read of the table may be split, and so numbered, in another way.
    """
    row = free_name(docs, "_row")
    placed = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    copies = near_copies(placed.select(F.col(row).alias("doc_id"), "text")).where("not kept")
    return placed.join(if_small(copies.select(F.col("doc_id").alias(row))), row, "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, corpus_table(spark, tables_dir, "benchmark"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded_texts(docs, read_model())


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark", uncontaminated_documents),
    ("secrets", documents_without_secrets),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = corpus_table(spark, tables_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        write_table(stage(spark, docs, tables_dir), path)
        docs = spark.read.parquet(path)
    return docs
