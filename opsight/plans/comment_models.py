"""Models learned from the order comments themselves, in all their languages: meaning and polarity of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import word_model as WM
from opsight.operators.vectors import nearest
from opsight.plans.orders_text import current_orders
from opsight.session import data_path
from opsight.sources.tables import write_table

POSITIVE, NEGATIVE = ("great", "excellent", "perfect"), ("broken", "rude", "terrible")


def nearest_comments(comments: DataFrame, vectors: DataFrame, question: str, k: int = 3) -> DataFrame:
    """The k embedded comments nearest to a typed question, which the same word vectors embed."""
    asked = comments.sparkSession.createDataFrame([(0, question)], "question_id int, question string")
    embedded = WM.embed_texts(asked, "question_id", "question", vectors)
    return nearest(embedded.select("question_id", "vector"), comments, k, "question_id", "vector", "o_orderkey", "vector").select(
        F.col("rank").cast("int"), "o_orderkey", "o_comment", "distance")


def learn_comment_embeddings(spark: SparkSession, tables_dir: str, question: str = "Customer is angry about broken packaging",
                             seed: int = 42) -> DataFrame:
    """Learn a vector for each word of the current comments, embed the comments and search them by a question.

    Stores word vectors, embedded comments and what the question finds, each in place of the last; returns the vectors.
    """
    def saved(df: DataFrame, name: str) -> DataFrame:
        path = data_path(spark, tables_dir, "orders", "learned", name)
        write_table(df, path)
        return spark.read.parquet(path)

    orders = current_orders(spark, tables_dir).select("o_orderkey", "o_comment")
    vectors = saved(WM.word_vectors(orders, "o_comment", seed=seed).withColumnRenamed("texts", "comments"), "word_vectors")
    comments = saved(WM.embed_texts(orders, "o_orderkey", "o_comment", vectors), "comment_vectors")
    saved(nearest_comments(comments, vectors, question), "question_hits")
    return vectors


def learn_word_polarity(spark: SparkSession, tables_dir: str, positive: tuple[str, ...] = POSITIVE,
                        negative: tuple[str, ...] = NEGATIVE) -> DataFrame:
    """Learn from a few seed words how each word of the current comments sounds, and score the comments by it.

    Stores polarities and scores, each in place of the last; returns the polarities.
    """
    orders = current_orders(spark, tables_dir).select("o_orderkey", "o_comment")
    path = data_path(spark, tables_dir, "orders", "learned", "word_polarity")
    write_table(WM.word_polarity(orders, "o_comment", list(positive), list(negative)), path)
    polarity = spark.read.parquet(path)
    write_table(WM.score_texts(orders, "o_orderkey", "o_comment", polarity), data_path(spark, tables_dir, "orders", "learned", "sentiment"))
    return polarity
