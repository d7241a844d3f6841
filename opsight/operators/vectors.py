"""Exact Euclidean distances and k-nearest search between a question set and a corpus.

Questions are broadcast in chunks of at most ``max_broadcast`` rows.
Each corpus partition is then mapped with ``mapInPandas``: distances to every question
are computed for 1,000 rows at a time with numpy (in double precision), and for search
only the k best of these per question leave the task, so the final exact ranking shuffles
at most k rows per question for each 1,000, never the question x corpus pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST = 10_000
ROWS = 1_000  # corpus rows compared at once; their vectors are held in double precision


def _question_chunks(questions: DataFrame, max_broadcast: int) -> Iterator[list]:
    """Question rows (id, vector) in lists of at most ``max_broadcast``; the driver holds one partition at a time."""
    rows = questions.toLocalIterator()
    while chunk := list(islice(rows, max_broadcast)):
        yield [(r[0], None if r[1] is None else np.asarray(r[1], dtype=np.float64)) for r in chunk]


def _mapper(bc, ckey: str, cvec: str, carry: list[str], k: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        questions = bc.value
        for pdf in (batch.iloc[start:start + ROWS] for batch in batches for start in range(0, len(batch), ROWS)):
            keys = pdf[ckey].to_numpy()
            vecs = pdf[cvec].to_numpy()
            width = np.array([-1 if v is None else len(v) for v in vecs])
            parts = []
            for w in np.unique(width[width >= 0]):
                rows = np.flatnonzero(width == w)
                C = np.array([np.asarray(vecs[i], dtype=np.float64) for i in rows]).reshape(len(rows), int(w))
                for qid, q in questions:
                    if q is None or len(q) != w:
                        d = np.full(len(rows), np.nan)
                    else:
                        d = np.sqrt(((C - q) ** 2).sum(axis=1))
                    sel = rows
                    if k is not None:
                        ok = ~np.isnan(d)
                        order = np.lexsort((keys[rows][ok], d[ok]))[:k]
                        sel, d = rows[ok][order], d[ok][order]
                    parts.append(pd.DataFrame({"question_id": qid, ckey: keys[sel], "distance": d,
                                               **{c: pdf[c].to_numpy()[sel] for c in carry}}))
            if k is None:
                # rows whose vector is null still pair with every question, at a null distance
                nulls = np.flatnonzero(width < 0)
                for qid, _ in questions:
                    if nulls.size:
                        parts.append(pd.DataFrame({"question_id": qid, ckey: keys[nulls], "distance": np.nan,
                                                   **{c: pdf[c].to_numpy()[nulls] for c in carry}}))
            if parts:
                out = pd.concat(parts, ignore_index=True)
                out["distance"] = out["distance"].astype(float)
                yield out
    return run


def _scan(questions: DataFrame, corpus: DataFrame, qkey: str, qvec: str, ckey: str, cvec: str,
          carry: list[str], k: int | None, max_broadcast: int) -> DataFrame:
    spark = corpus.sparkSession
    q = questions.select(F.col(qkey).alias("question_id"), F.col(qvec).alias("qv"))
    fields = [T.StructField("question_id", questions.schema[qkey].dataType), corpus.schema[ckey],
              T.StructField("distance", T.DoubleType())] + [corpus.schema[c] for c in carry]
    schema = T.StructType(fields)
    src = corpus.select(ckey, cvec, *carry)
    out = None
    for chunk in _question_chunks(q, max_broadcast):
        bc = spark.sparkContext.broadcast(chunk)
        part = src.mapInPandas(_mapper(bc, ckey, cvec, carry, k), schema)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], schema)
    # NaN marks a missing distance inside the mapper; expose it as null
    return out.withColumn("distance", F.when(~F.isnan("distance"), F.col("distance")))


def pair_distances(questions: DataFrame, corpus: DataFrame, qkey: str, qvec: str, ckey: str, cvec: str,
                   max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """(question, corpus row, distance) for every pair; null for null or mismatched vectors."""
    carry = [c for c in corpus.columns if c not in (ckey, cvec)]
    return _scan(questions, corpus, qkey, qvec, ckey, cvec, carry, None, max_broadcast)


def nearest(questions: DataFrame, corpus: DataFrame, k: int, qkey: str, qvec: str, ckey: str, cvec: str,
            max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """Per question, the k corpus rows with the smallest distance (ties by smaller key), ranked."""
    carry = [c for c in corpus.columns if c not in (ckey, cvec)]
    local = _scan(questions, corpus, qkey, qvec, ckey, cvec, carry, k, max_broadcast).filter(F.col("distance").isNotNull())
    w = Window.partitionBy("question_id").orderBy(F.col("distance"), F.col(ckey))
    return local.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
