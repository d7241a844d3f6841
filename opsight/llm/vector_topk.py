"""Exact top-k search by inner product with a table of pivot distances.

For any pivot p, |d(q, p) - d(x, p)| is at most d(q, x). Rows that lie alike to the pivots form a
cell, which has a nearest and a farthest distance to each. How far a query lies outside of these
bounds its distance to the cell from below, and so the inner product
(|q|^2 + |x|^2 - d(q, x)^2) / 2 from above. Cells are evaluated in the order of their bounds, each
for those queries whose k-th best score found so far is no higher.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table, stored

BLOCK_BYTES, QUERY_ROWS, PIVOTS, CELL_ROWS = 1 << 24, 1024, 32, 512


def packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Gather (id, vector) rows in so many blocks by a hash."""
    return (rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
            .groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("members")))


def matrix(members: list[dict], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block by id; short vectors are filled with zeros, which add nothing."""
    members = sorted(members, key=lambda m: m["id"])
    out = np.zeros((len(members), width))
    for row, m in zip(out, members):
        row[:len(m["vector"])] = m["vector"]
    return np.array([m["id"] for m in members], np.int64), out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def cell_bounds(queries: np.ndarray, to_pivots: np.ndarray, near: np.ndarray, far: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Highest inner product that each query can have with any row of each cell."""
    outside = np.zeros((len(queries), len(norms)))
    for distance, nearest, farthest in zip(to_pivots.T, near.T, far.T):
        np.maximum(outside, np.maximum(nearest - distance[:, None], distance[:, None] - farthest), out=outside)
    squares = (queries * queries).sum(1)[:, None] + norms
    return (squares - outside ** 2) / 2 + 1e-9 * squares + 1e-6  # rounding of the distances


def best_of_block(queries: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, id and score of the k best rows of each query, ties to smaller ids."""
    at, found, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    kth = np.full(len(queries), -np.inf)
    for cell in np.argsort(-bounds.max(0), kind="stable"):
        asking = np.flatnonzero(bounds[:, cell] >= kth)
        if not len(asking):
            continue
        part = slice(cell * CELL_ROWS, (cell + 1) * CELL_ROWS)
        scores = queries[asking] @ rows[part].T
        scores[own_ids[asking][:, None] == ids[part]] = -np.inf
        least = kth[asking]
        if least.min() == -np.inf and scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(query):
            continue
        at, found, best = np.append(at, asking[query]), np.append(found, ids[part][row]), np.append(best, scores[query, row])
        order = np.lexsort((found, -best, at))
        at, found, best = at[order], found[order], best[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        kth[at[rank == k - 1]] = best[rank == k - 1]
        at, found, best = (x[rank < k] for x in (at, found, best))
    return at, found, best


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k rows of highest inner product for each row that ``is_query`` picks.

    Vectors hold whole numbers; products are exact up to 2^53. Returns query_id, rank from 1,
    the id and the score, ties going to smaller ids. Rows with the query's own id aren't its
    candidates; repeated rows count once; rows with a null id or vector take no part; a table
    with one row or none gives no result. Queries are dealt out in packs that meet each block
    of rows, so neither side has to fit in one task or in the driver.
    """
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                 is_query.alias("asks"))
                  .where("id is not null and vector is not null").distinct())
    pivots = rows.orderBy(F.xxhash64("id", "vector"), "id").limit(PIVOTS).collect()
    if not pivots:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    n_rows, n_queries, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(1, width)
    _, pivot_rows = matrix([{"id": i, "vector": p["vector"]} for i, p in enumerate(pivots)], width)
    n_blocks = -(-n_rows * width * 8 // BLOCK_BYTES)

    def celled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, members in zip(batch["block"], batch["members"]):
                ids, data = matrix(members, width)
                table = distances(data, pivot_rows)
                order = np.lexsort((table.min(1), table.argmin(1)))
                starts = np.arange(0, len(ids), CELL_ROWS)
                yield pd.DataFrame([{
                    "block": block, "ids": ids[order], "vectors": data[order].ravel(),
                    "near": np.minimum.reduceat(table[order], starts).ravel(), "far": np.maximum.reduceat(table[order], starts).ravel(),
                    "norms": np.maximum.reduceat((data * data).sum(1)[order], starts)}])

    blocks = packed(rows.select("id", "vector"), n_blocks).mapInPandas(
        celled, "block int, ids array<long>, vectors array<double>, near array<double>, far array<double>, norms array<double>")
    asked = (packed(rows.where("asks").select("id", "vector"), max(1, -(-n_queries // QUERY_ROWS)))
             .select(F.col("members").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, ids, data, near, far, norms in batch.itertuples(index=False):
                query_ids, asked_rows = matrix(queries, width)
                near, far = (x.reshape(-1, len(pivot_rows)) for x in (near, far))
                bounds = cell_bounds(asked_rows, distances(asked_rows, pivot_rows), near, far, norms)
                at, found, scores = best_of_block(asked_rows, query_ids, ids, data.reshape(-1, width), bounds, k)
                yield pd.DataFrame({"query_id": query_ids[at], id_col: found, "score": scores.astype(np.int64)})

    # Spark takes the packs for as small as before they were repeated for each block, and would broadcast them
    found = asked.hint("merge").join(blocks, "block").drop("block").mapInPandas(
        search, f"query_id long, {id_col} long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 rows of highest inner product for every 50th embedding, in steps of 1/256.

    Vectors that are null or hold a null, infinite or undefined component take no part.
    """
    x = F.col("embedding")
    rows = corpus_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").where(
        x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    scaled = rows.withColumn("embedding", F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("double")))
    return top_k(scaled, F.col("vec_id") % 50 == 0, 5)
