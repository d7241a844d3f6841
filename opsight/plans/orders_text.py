"""Named queries over the order change log and the vector tables: current orders, the
vector knowledge base, exact search, retrieval-augmented answers and text-model columns.

Text models come from a backend factory (default: the offline
:class:`opsight.functions.textmodels.LocalTextBackend`); every result records the
backend's name so a default is never mistaken for a hosted model.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.textmodels import APOLOGY_INSTRUCTION, LocalTextBackend, local_backend
from opsight.operators import changelog as CL
from opsight.operators import text as TX
from opsight.operators.vectors import nearest, pair_distances
from opsight.session import data_path
from opsight.sources.tables import read_table, write_table

EMBED_DIM = 768
QUESTION_ID_LIMIT = 5  # embeddings rows with vec_id below this are the questions
COMPLETE_INSTRUCTION = "Summarise the customer's request in one sentence."
RAG_INSTRUCTION = ("You are a helpful assistant. Use only the context to answer the question. "
                   "If the context does not contain the answer, say so.")


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "order_changes")


# ---------------------------------------------------------------- change log

def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.live_orders(CL.merge_changes(CL.distinct_changes(_log(spark, tables_dir))))


def pending_rows(spark: SparkSession, tables_dir: str, consumed: DataFrame | None = None) -> DataFrame:
    """New inserts not yet in the knowledge base (``consumed`` change ids), read-only."""
    return CL.pending_inserts(_log(spark, tables_dir), consumed)


PENDING_ROWS_SQL = """SELECT DISTINCT change_id, o_orderkey, o_comment FROM order_changes
WHERE action = 'INSERT' AND is_update = false"""


# ---------------------------------------------------------------- knowledge base and search

def build_kb(orders: DataFrame, factory=local_backend, dim: int = EMBED_DIM) -> DataFrame:
    return orders.select("o_orderkey", F.col("o_comment").alias("order_text"),
                         TX.embed(F.col("o_comment"), dim, factory).alias("order_vector"))


def build_knowledge_base(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    """Key, text and embedding of every current order comment, stored replacing the old base."""
    path = data_path(spark, tables_dir, "orders", "knowledge_base")
    write_table(build_kb(current_orders(spark, tables_dir), factory), path)
    return spark.read.parquet(path)


def embed_text(spark: SparkSession, tables_dir: str, model_name: str = "local-rules-v1") -> DataFrame:
    """One embedding per distinct non-null comment text."""
    factory = lambda: LocalTextBackend(model_name)
    texts = _log(spark, tables_dir).select(F.col("o_comment").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", TX.embed(F.col("text"), EMBED_DIM, factory).alias("vector"),
                        F.lit(model_name).alias("model_name"))


def _embeddings(spark, tables_dir):
    emb = read_table(spark, tables_dir, "embeddings")
    return emb.filter(F.col("vec_id") < QUESTION_ID_LIMIT), emb.filter(F.col("vec_id") >= QUESTION_ID_LIMIT)


def vector_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean distance between each question vector and each corpus vector."""
    q, c = _embeddings(spark, tables_dir)
    return pair_distances(q, c.select("vec_id", "embedding"), "vec_id", "embedding", "vec_id", "embedding").select(
        "question_id", "vec_id", "distance")


VECTOR_DISTANCES_SQL = """WITH q AS (SELECT vec_id AS question_id, embedding AS qv FROM embeddings WHERE vec_id < 5),
c AS (SELECT vec_id, embedding FROM embeddings WHERE vec_id >= 5)
SELECT question_id, vec_id, CASE WHEN len(qv) = len(embedding) THEN
  sqrt(list_sum(list_transform(list_zip(qv, embedding), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2))) END AS distance
FROM q, c"""


def semantic_search(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k nearest corpus vectors to each question by exact distance."""
    q, c = _embeddings(spark, tables_dir)
    hits = nearest(q, c.select("vec_id", "embedding", "label"), k, "vec_id", "embedding", "vec_id", "embedding")
    return hits.select("question_id", F.col("rank").cast("int"), "vec_id", "distance", "label")


SEMANTIC_SEARCH_SQL = f"""WITH d AS ({VECTOR_DISTANCES_SQL.replace('SELECT question_id, vec_id,', 'SELECT question_id, vec_id, label,', 1).replace('SELECT vec_id, embedding FROM embeddings WHERE', 'SELECT vec_id, embedding, label FROM embeddings WHERE', 1)}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY distance, vec_id) AS INTEGER) AS rank
      FROM d WHERE distance IS NOT NULL)
SELECT question_id, rank, vec_id, distance, label FROM r WHERE rank <= 3"""


def retrieve(spark: SparkSession, kb: DataFrame, question: str, k: int, factory=local_backend) -> DataFrame:
    """The k knowledge-base entries nearest to an embedded question, ranked."""
    q = spark.createDataFrame([(0, question)], "qid int, question string").select(
        "qid", TX.embed(F.col("question"), EMBED_DIM, factory).alias("qv"))
    hits = nearest(q, kb, k, "qid", "qv", "o_orderkey", "order_vector")
    return hits.select(F.col("rank").cast("int"), "o_orderkey", "order_text", "distance")


def search_comments(spark: SparkSession, tables_dir: str, question: str = "Customer is angry about broken packaging",
                    k: int = 3, factory=local_backend) -> DataFrame:
    """The k order comments nearest to a typed question; null and blank comments say nothing and take no part."""
    entries = build_knowledge_base(spark, tables_dir, factory).where(F.col("order_text").rlike(r"(?U)\S"))
    return retrieve(spark, entries, question, k, factory).withColumnRenamed("distance", "distance_score")


def rag_answer(spark: SparkSession, tables_dir: str, question: str = "Which orders mention a late delivery?",
               k: int = 1, factory=local_backend) -> DataFrame:
    """Answer from the nearest knowledge-base texts: one model call over the ranked context."""
    kb = build_knowledge_base(spark, tables_dir, factory)
    ctx = retrieve(spark, kb, question, k, factory)
    context = ctx.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "order_text"))),
                                               lambda e: F.coalesce(e["order_text"], F.lit(""))), "\n").alias("context"))
    prompt = TX.prompt(RAG_INSTRUCTION, F.col("context"), question)
    # one model call for the whole context; its single reply is attached to every context row
    answer = context.select(TX.complete(prompt, factory).alias("r")).first()["r"]["value"]
    answered = _store(spark, tables_dir, ctx.withColumn("answer", F.lit(answer).cast("string")), "rag_answer")
    return answered.select("rank", "o_orderkey", "order_text", "distance", "answer")


def answer_for_key(spark: SparkSession, tables_dir: str, key: int | None = None,
                   question: str = "What is this order about?", factory=local_backend) -> DataFrame:
    """Answer a question about one order from the text stored under its key.

    The knowledge base is the one kept by the streaming refresh; with ``key`` unset the
    smallest key in it is used. An absent key gives null context and answer without a call.
    """
    from opsight.streaming.knowledge_base import refreshed_knowledge_base
    kb = refreshed_knowledge_base(spark, tables_dir, factory)
    if key is None:
        key = kb.agg(F.min("o_orderkey")).first()[0]
    wanted = spark.createDataFrame([(key,)], "o_orderkey bigint")
    latest = kb.filter(F.col("o_orderkey") == F.lit(key)).groupBy("o_orderkey").agg(
        F.max_by("order_text", "change_id").alias("context_text"))
    row = wanted.join(latest, "o_orderkey", "left")
    prompt = TX.prompt(RAG_INSTRUCTION, F.col("context_text"), question)
    return TX.with_text_result(row.withColumn("r", TX.complete(prompt, factory)), "r", "answer").select(
        "o_orderkey", "context_text", "answer")


# ---------------------------------------------------------------- text-model columns

def _store(spark, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Write a result to a folder of its own, so that results of earlier runs stay readable."""
    path = data_path(spark, tables_dir, "orders", name, uuid.uuid4().hex[:12])
    write_table(df, path)
    return spark.read.parquet(path)


def complete_prompt(spark: SparkSession, tables_dir: str, instruction: str = COMPLETE_INSTRUCTION,
                    model_name: str = "local-rules-v1", factory=None) -> DataFrame:
    """A model completion of a fixed instruction plus each current order's comment.

    ``model_name`` names the model of the default backend; a ``factory`` plugs in another
    backend, whose own name is then recorded.
    """
    if factory is None:
        factory = lambda: LocalTextBackend(model_name)
    orders = current_orders(spark, tables_dir)
    prompt = TX.prompt(instruction, F.col("o_comment"))
    out = TX.with_text_result(orders.withColumn("r", TX.complete(prompt, factory)), "r", "completion")
    out = out.select("o_orderkey", "completion", "error", F.lit(TX.backend_name(factory)).alias("model_name"))
    return _store(spark, tables_dir, out, "completions")


def classify_by_prompt(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    """One-word sentiment label per comment from a prompted model, normalised to the label set."""
    orders = current_orders(spark, tables_dir)
    prompt = TX.classify_prompt(F.col("o_comment"))
    out = TX.with_text_result(orders.withColumn("r", TX.complete(prompt, factory)), "r", "reply")
    out = out.select("o_orderkey", TX.normalise_label(F.col("reply")).alias("label"), "error")
    return _store(spark, tables_dir, out, "classified")


def comment_sentiment(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    """Sentiment score and Positive / Negative / Neutral label per current comment."""
    orders = current_orders(spark, tables_dir)
    scored = orders.select("o_orderkey", TX.sentiment(F.col("o_comment"), factory).alias("sentiment_score"))
    scored = _store(spark, tables_dir, scored, "sentiment")
    return scored.withColumn("sentiment_label", TX.sentiment_label(F.col("sentiment_score")))


def complaint_replies(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    """A polite apology for every order with a negative comment, drafted from that comment and stored, not sent."""
    scored = current_orders(spark, tables_dir).select("o_orderkey", "o_comment",
                                                      TX.sentiment(F.col("o_comment"), factory).alias("sentiment_score"))
    scored = _store(spark, tables_dir, scored, "complaint_scores")  # so that only complaints go to the text model
    complaints = scored.where(TX.sentiment_label(F.col("sentiment_score")) == "Negative")
    drafts = TX.with_text_result(complaints.withColumn("r", TX.complete(TX.prompt(APOLOGY_INSTRUCTION, F.col("o_comment")), factory)),
                                 "r", "draft_email")
    drafts = drafts.withColumn("model_name", F.lit(TX.backend_name(factory)))
    return _store(spark, tables_dir, drafts, "complaint_replies")


def _long_comments(spark, tables_dir):
    return current_orders(spark, tables_dir).filter(F.char_length("o_comment") > 50)


def summarize_comments(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    """A model summary of every current comment longer than 50 characters."""
    rows = _long_comments(spark, tables_dir)
    out = TX.with_text_result(rows.withColumn("r", TX.summarize(F.col("o_comment"), factory)), "r", "summary")
    return _store(spark, tables_dir, out.select("o_orderkey", "o_comment", "summary", "error"), "summaries")


def translate_summaries(spark: SparkSession, tables_dir: str, source: str = "en", target: str = "fr",
                        factory=local_backend) -> DataFrame:
    """Summaries of the long comments, translated from ``source`` to ``target``."""
    summaries = summarize_comments(spark, tables_dir, factory)
    out = summaries.withColumn("t", TX.translate(F.col("summary"), source, target, factory)).select(
        "o_orderkey", "summary", F.col("t.value").alias("summary_fr"),
        F.coalesce(F.col("error"), F.col("t.error")).alias("error"))
    return _store(spark, tables_dir, out, "translations")


SUMMARY_ROWS_SQL = """WITH c AS (SELECT DISTINCT * FROM order_changes),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_id DESC) = 1)
SELECT o_orderkey FROM l WHERE action = 'INSERT' AND length(o_comment) > 50"""
