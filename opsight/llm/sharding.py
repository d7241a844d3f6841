"""Reproducible shuffle of documents into shards by a Feistel permutation of row numbers.

Rows get global numbers in the order of (id, text checksum, size). A keyed Feistel network
with cycle walking permutes the numbers 0 .. n-1, so the shard and slot of any row number can
be computed without looking at other rows, and the row number of any slot by the inverse.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table, stored

ROUNDS = 6
POSITION_BITS = 33  # monotonically_increasing_id keeps the position within a partition in these bits


class RowPermutation:
    """A keyed bijection on 0 .. n-1 that needs no stored table."""

    def __init__(self, n: int, seed: int):
        bits = max(2, (n - 1).bit_length())
        self.n, self.low = n, np.uint64(bits // 2)
        self.masks = [np.uint64((1 << (bits // 2)) - 1), np.uint64((1 << (bits - bits // 2)) - 1)]
        self.keys = np.random.default_rng(seed).integers(1, 2**63, ROUNDS, dtype=np.uint64)

    def _mixed(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    def _pass(self, x: np.ndarray, rounds: range) -> np.ndarray:
        halves = [x & self.masks[0], x >> self.low]
        for r in rounds:  # each step xors one half with a function of the other, so it undoes itself
            side = r % 2
            halves[side] = halves[side] ^ (self._mixed(halves[1 - side], self.keys[r]) & self.masks[side])
        return halves[0] | (halves[1] << self.low)

    def _walk(self, x: np.ndarray, rounds: range) -> np.ndarray:
        out = self._pass(np.asarray(x, dtype=np.uint64), rounds)
        while (outside := out >= self.n).any():
            out[outside] = self._pass(out[outside], rounds)
        return out.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Shuffled position of each row number."""
        return self._walk(rows, range(ROUNDS))

    def row_at(self, places: np.ndarray) -> np.ndarray:
        """Row number at each shuffled position."""
        return self._walk(places, range(ROUNDS - 1, -1, -1))


def number_rows(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` 0 .. n-1 in the given order; also returns n.

    Rows equal in all order columns are interchangeable; a hot value is spread over several
    ranges by the position of its rows in the input. The numbered rows are checkpointed, as a
    range partitioning that is computed again may choose other bounds.
    """
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie"))
    placed = stored(ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1).alias("_pos")))
    sizes = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())  # a row per partition
    starts = [0, *accumulate(n for _, n in sizes)]
    offsets = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_part int, _start long")
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn("row_number", F.col("_start") + F.col("_pos"))
    return numbered.drop("_part", "_pos", "_start"), starts[-1]


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """Deal documents out in shuffled order; shard row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, row_number, shard and
    slot (0, 1, ... without gaps in each shard). A null text has size 16 and checksum 0. Null or
    repeated ids and repeated rows are dealt like any other row. The same rows get the same
    places however the input files are split. Texts are not shuffled, only these columns.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id"), (F.octet_length(data) + 16).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    numbered, n = number_rows(rows, ["doc_id", "text_crc32", "size"])
    permutation = RowPermutation(max(n, 1), seed)

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(row.to_numpy()))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select("doc_id", "size", "text_crc32", "row_number",
                         (F.col("_place") % n_shards).cast("int").alias("shard"),
                         F.expr(f"_place div {n_shards}").alias("slot"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    dealt = shard_documents(corpus_table(spark, tables_dir, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
