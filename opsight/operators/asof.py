"""As-of joins: for each row, the nearest event of its key on one side in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(rows: DataFrame, events: DataFrame, key: str, time_col: str, event_col: str, range_days: int = 30) -> DataFrame:
    """Add ``event_col``: the earliest event of the row's key strictly after its time, or null.

    ``rows`` and ``events`` both have ``key``; times are zone-less timestamps. Rows and events meet
    within ranges of days, and a range without a later event of its own takes the first one of the
    key's later ranges. So a key with very many rows is spread over as many tasks as it has ranges.
    Repeated rows are kept. A null key or time has no next event.
    """
    def micros(column: str):
        return F.unix_micros(F.col(column).cast("timestamp"))

    def placed(df: DataFrame, at) -> DataFrame:
        return df.withColumn("_at", at).withColumn("_range", F.floor(F.col("_at") / F.lit(range_days * 86_400_000_000)))

    dates = placed(events.select(key, event_col).where(F.col(key).isNotNull() & F.col(event_col).isNotNull()).distinct(),
                   micros(event_col))
    asking = placed(rows, micros(time_col))
    # the first event of each range, carried back to the ranges before it
    ranges = (dates.groupBy(key, "_range").agg(F.min(event_col).alias("_first"))
              .unionByName(asking.select(key, "_range").distinct().withColumn("_first", F.lit(None).cast("timestamp_ntz")))
              .groupBy(key, "_range").agg(F.min("_first").alias("_first")))
    later = Window.partitionBy(key).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, "_range", F.min("_first").over(later).alias("_later"))
    # within a range, from the last moment to the first: the least event met at a later time
    both = asking.withColumn("_asks", F.lit(True)).unionByName(
        dates.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    after = Window.partitionBy(key, "_range").orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    met = both.withColumn("_within", F.min(event_col).over(after)).where("_asks")
    return (met.drop(event_col).join(carried, [key, "_range"], "left")
            .withColumn(event_col, F.coalesce("_within", "_later")).select(*rows.columns, event_col))
