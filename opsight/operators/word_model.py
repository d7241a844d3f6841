"""What words of a text collection mean, and how they sound, learned from the words near them.

Nothing here knows a language: a word is a run of letters, and all else comes from counts of pairs of
words that stand near each other. Each pair of places is counted on the executor that reads the text,
so that only pairs of distinct words are moved.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.vectors import vector_array
from opsight.session import fresh_path
from opsight.sources.tables import write_table

WIDTH = 768
STEPS_A_JOB = 8
SMALL_VOCABULARY = 20_000  # words, 60 MB of vectors


def words(text: Column) -> Column:
    """The words of a text in order, lower-cased: longest runs of letters and combining marks."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"), 1), F.lower)


def near_pairs(texts: DataFrame, text_col: str, reach: int) -> DataFrame:
    """How often each two different words stand at most ``reach`` words apart: word, near, n; in both directions."""
    def at_distance(d: Column) -> Column:
        left = F.greatest(F.size("w") - d, F.lit(0))
        return F.zip_with(F.slice("w", F.lit(1), left), F.slice("w", d + 1, left), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    split = texts.select(words(F.col(text_col)).alias("w")).where(F.size("w") > 1)
    pairs = (split.select(F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("d"), "w").select(F.inline(at_distance(F.col("d"))))
             .where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n")))
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), "n"),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("near"), "n"))))


def _stored(df: DataFrame) -> DataFrame:
    """Write a step to the shared folder, so that what follows reads it and not all before it."""
    path = fresh_path(df.sparkSession, "word_model")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_vectors(texts: DataFrame, text_col: str, reach: int = 10, seed: int = 42) -> DataFrame:
    """A vector of 768 floats per word, by the company it keeps: word, texts (that hold it), vector.

    The row of a word in the table of pairs, weighted by how much more often two words meet than chance
    would have it, is projected to 768 dimensions by random signs. The signs of a word come from its hash,
    so neither the order of rows nor other words change them. Vectors have length 1; a word without
    company has zeros.
    """
    vocabulary = texts.select(F.explode(F.array_distinct(words(F.col(text_col)))).alias("word")).groupBy("word").agg(
        F.count("*").alias("texts"))
    pairs = _stored(near_pairs(texts, text_col, reach))
    totals = _stored(pairs.groupBy("word").agg(F.sum("n").alias("total")))
    everything = totals.agg(F.sum("total")).first()[0] or 1
    chance = (pairs.join(totals, "word").join(totals.select(F.col("word").alias("near"), F.col("total").alias("near_total")), "near")
              .withColumn("weight", F.log(F.col("n") * F.lit(float(everything)) / F.col("total") / F.col("near_total"))))
    bits = F.transform(F.sequence(F.lit(0), F.lit(WIDTH // 64 - 1)), lambda i: F.xxhash64("near", i, F.lit(seed)))
    signs = F.flatten(F.transform(bits, lambda b: F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(b, i).cast("double") * 2 - 1)))
    company = chance.where("weight > 0").groupBy("word").agg(
        Summarizer.mean(array_to_vector(signs), F.col("weight")).alias("mean")).select("word", vector_to_array("mean").alias("mean"))
    return vocabulary.join(company, "word", "left").select("word", "texts", F.coalesce(
        _unit("mean"), F.array_repeat(F.lit(0.0), WIDTH)).cast("array<float>").alias("vector"))


def _unit(vector: str) -> Column:
    """The vector at length 1; null if it is null or zero."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    return F.when(length > 0, F.transform(vector, lambda x: x / length))


def embed_texts(texts: DataFrame, key: str, text_col: str, vectors: DataFrame, small: int = SMALL_VOCABULARY) -> DataFrame:
    """Each row's ``key``, text and vector: the mean of its words' vectors, at length 1.

    Words without a vector are ignored; a text with no other words has a null vector. Keys are unique.
    Up to ``small`` words, their vectors are sent to all executors; beyond that, words are joined to them.
    """
    known = vectors.select("word", "vector")
    if known.count() <= small:
        return texts.select(key, text_col, _mean_vector(known)(words(F.col(text_col))).alias("vector"))
    places = texts.select(key, F.explode(words(F.col(text_col))).alias("word")).groupBy(key, "word").agg(F.count("*").cast("double").alias("n"))
    means = places.join(known, "word").groupBy(key).agg(
        Summarizer.mean(array_to_vector("vector"), F.col("n")).alias("mean")).select(key, vector_to_array("mean").alias("mean"))
    return texts.select(key, text_col).join(means, key, "left").select(key, text_col, _unit("mean").cast("array<float>").alias("vector"))


def _mean_vector(vectors: DataFrame):
    """A function of arrays of words that gives the mean of their vectors at length 1, or null."""
    rows = vectors.collect()
    table = vectors.sparkSession.sparkContext.broadcast(
        ({r[0]: i for i, r in enumerate(rows)}, np.array([r[1] for r in rows], dtype=np.float32).reshape(len(rows), -1)))

    @F.arrow_udf("array<float>")
    def mean(texts: pa.Array) -> pa.Array:
        places, matrix = table.value
        means, valid = np.zeros((len(texts), matrix.shape[1]), dtype=np.float32), np.zeros(len(texts), dtype=bool)
        for i, text in enumerate(texts):  # one text's words at a time
            found = [places[w] for w in text.as_py() or () if w in places]
            total = matrix[found].sum(axis=0, dtype=np.float64) if found else np.zeros(1)
            length = np.linalg.norm(total)
            if length > 0:
                means[i], valid[i] = total / length, True
        return vector_array(means[valid], valid)

    return mean


def word_polarity(texts: DataFrame, text_col: str, positive: list[str], negative: list[str], reach: int = 5,
                  error: float = 2.5e-10) -> DataFrame:
    """How positive (1) or negative (-1) each word sounds, spread from a few seed words: word, polarity.

    Every other word has half the mean polarity of the words near it. Each step of the spread halves the
    distance to the one solution, so the number of steps follows from the error allowed.
    """
    seeds = F.when(F.col("word").isin(positive), 1.0).when(F.col("word").isin(negative), -1.0)
    vocabulary = _stored(texts.select(F.explode(words(F.col(text_col))).alias("word")).distinct())
    pairs = near_pairs(texts, text_col, reach).where(~F.col("word").isin([*positive, *negative]))
    totals = pairs.groupBy("word").agg(F.sum("n").alias("total"))
    shares = _stored(pairs.join(totals, "word").select("word", "near", (F.col("n") / F.col("total") / 2).alias("share")))
    fixed = _stored(vocabulary.select("word", seeds.alias("polarity")).where("polarity is not null"))
    polarity = fixed
    for _ in range(math.ceil(-math.log2(error) / STEPS_A_JOB)):
        for _ in range(STEPS_A_JOB):
            near = polarity.select(F.col("word").alias("near"), "polarity")
            polarity = shares.join(near, "near").groupBy("word").agg(
                F.sum(F.col("share") * F.col("polarity")).alias("polarity")).union(fixed)
        polarity = _stored(polarity)
    return vocabulary.join(polarity, "word", "left").select("word", F.coalesce("polarity", F.lit(0.0)).alias("polarity"))


def score_texts(texts: DataFrame, key: str, text_col: str, polarity: DataFrame) -> DataFrame:
    """Each row's ``key`` and sentiment: the mean polarity of its words, 0 without any. Keys are unique."""
    places = texts.select(key, F.explode(words(F.col(text_col))).alias("word")).groupBy(key, "word").agg(F.count("*").alias("n"))
    means = places.join(polarity, "word").groupBy(key).agg((F.sum(F.col("n") * F.col("polarity")) / F.sum("n")).alias("mean"))
    return texts.select(key).join(means, key, "left").select(key, F.coalesce("mean", F.lit(0.0)).alias("sentiment"))
