"""Exact-size random selection without a global sort.

``select_smallest`` flags exactly ``k`` rows: those with the smallest (draw, key) pairs,
where the draw is the keyed hash of :mod:`opsight.functions.draws`. Instead of ranking all
rows in one task (an unpartitioned window), it counts rows per bucket of the draw, finds
the bucket that holds rank ``k`` from the running total, and narrows into that bucket until
it is small; only then are the rows of that one bucket sorted. Each level is one scan with
a map-side partial count, and the histogram it returns has at most ``buckets`` rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions import draws

_SPACE = 1 << 32


def _histogram(df: DataFrame, h: str, lo: int, width: int):
    hist = df.groupBy(F.floor((F.col(h) - F.lit(lo)) / F.lit(width)).cast("long").alias("b")).count().collect()
    b_idx = np.array([r["b"] for r in hist], dtype=np.int64)
    b_cnt = np.array([r["count"] for r in hist], dtype=np.int64)
    order = np.argsort(b_idx)
    return b_idx[order], b_cnt[order]


def _pivot(df: DataFrame, h: str, key: str, k: int, buckets: int, small: int, rows: int | None = None):
    """Return the k-th smallest (h, key) pair of ``df`` (1-based), or None when k <= 0.

    ``rows`` (the row count, when known) skips the histogram for small inputs and sizes
    it for large ones, aiming at a boundary bucket of about ``small / 4`` rows.
    """
    if k <= 0:
        return None
    need, cur = k, df
    if rows is not None and rows <= small:
        need = min(k, rows)
    else:
        if rows is not None:
            buckets = int(min(buckets, max(64, -(-4 * rows // small))))
        lo, hi = 0, _SPACE
        while hi - lo > 1:
            width = -(-(hi - lo) // buckets)
            b_idx, b_cnt = _histogram(cur, h, lo, width)
            if b_cnt.size == 0:
                return None
            need = min(need, int(b_cnt.sum()))
            cum = np.cumsum(b_cnt)
            t = int(np.searchsorted(cum, need))
            need -= int(cum[t - 1]) if t > 0 else 0
            lo, hi = lo + int(b_idx[t]) * width, min(hi, lo + (int(b_idx[t]) + 1) * width)
            cur = cur.filter((F.col(h) >= F.lit(lo)) & (F.col(h) < F.lit(hi)))
            if int(b_cnt[t]) <= small:
                break
    row = cur.select(h, key).orderBy(F.col(h), F.col(key)).offset(need - 1).limit(1).collect()
    return (row[0][0], row[0][1]) if row else None


def select_smallest(df: DataFrame, k: int, key: str, salt: str, seed: int = 42, flag: str = "selected",
                    buckets: int = 65536, small: int = 200_000, rows: int | None = None) -> DataFrame:
    """Add boolean ``flag``: true for exactly ``min(k, rows)`` rows chosen uniformly at random.

    ``key`` must be unique per row; the draw is keyed on it, so the choice does not depend
    on partitioning.
    """
    h = f"__h_{flag}"
    keyed = df.withColumn(h, draws.hash32(key, salt, seed))
    pivot = _pivot(keyed.select(h, key), h, key, int(k), buckets, small, rows)
    if pivot is None:
        return keyed.withColumn(flag, F.lit(False)).drop(h)
    ph, pk = pivot
    cond: Column = (F.col(h) < F.lit(ph)) | ((F.col(h) == F.lit(ph)) & (F.col(key) <= F.lit(pk)))
    return keyed.withColumn(flag, F.coalesce(cond, F.lit(False))).drop(h)


def nth_smallest(df: DataFrame, value: str, k: int, rows: int, buckets: int = 65536, small: int = 200_000) -> float:
    """The exact ``k``-th smallest (from 1) of ``rows`` numbers between 0 and 1, whatever the partitioning."""
    placed = df.select(F.least(F.floor(F.col(value) * _SPACE), F.lit(_SPACE - 1)).alias("__place"), value)
    return float(_pivot(placed, "__place", value, max(1, k), buckets, small, rows)[1])


def number_copies(df: DataFrame, out: str = "copy_index", block: int = 1_000_000) -> DataFrame:
    """Give each identical copy of a row its own index 0..c-1, keeping the rows' multiset.

    Copies are counted with a map-side partial aggregate. Groups of at most ``block`` copies
    are regenerated where their count lands; larger groups are first cut into blocks of
    ``block`` rows that are spread over tasks, so a group of copies holding a large share
    of the table never lands in a single task, and only those few block rows move.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c"))
    small = counts.filter(F.col("__c") <= block).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("long"), F.col("__c") - 1)).alias(out))
    big = counts.filter(F.col("__c") > block)
    blocks = big.withColumn("__b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__c") - 1) / block))))
    blocks = blocks.repartition(F.col("__b"), *[F.col(c) for c in cols])
    start = F.col("__b") * block
    stop = F.least(F.col("__c"), start + block) - 1
    return small.unionByName(blocks.select(*cols, F.explode(F.sequence(start, stop)).alias(out)))
