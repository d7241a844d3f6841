"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """node and part (the smallest node linked with it, over any number of links).

    ``links`` has two columns of numbers. Nodes are tied to ever smaller neighbours, from above
    and from below in turn, until each is tied to the smallest of its component; the number of
    turns grows with the logarithm of the component's size. Null and self links are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    ties = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    while True:
        both = ties.union(ties.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        ties = (both.join(least, "high").where("low > high")
                .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = ties.groupBy("high").agg(F.min("low").alias("least"))
        ties = stored(ties.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("tie"))
            .select("tie.*").where("high != low").distinct())
        # done when each node is tied to one that is tied to none itself
        roles = ties.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
                            .alias("r")).groupBy("r.node").agg(F.sum("r.up").alias("up"), F.max("r.down").alias("down"))
        if not roles.agg(F.count_if((F.col("up") > 1) | (F.col("up") > 0) & (F.col("down") > 0))).first()[0]:
            break
    parts = ties.select(F.col("high").alias("node"), F.col("low").alias("part"))
    return parts.union(parts.select(F.col("part").alias("node"), "part").distinct())
