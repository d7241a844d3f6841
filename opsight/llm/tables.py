"""Input tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.session import fresh_path
from opsight.sources.tables import table_path

BROADCAST_ROWS = 1_000_000


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark``, ``labels`` or ``embeddings`` as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def if_small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its rows, counted now, are few; else Spark joins it by a shuffle.

    For tables of a few short columns, about 30 MB at the bound.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it from there.

    It is computed once, and no executor that is lost later takes part of it along. The files
    go when the application ends, or earlier with :func:`discard`.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "steps")
    df.write.parquet(path)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(location)
    out = spark.read.schema(df.schema).parquet(path)
    out.stored_at = location
    return out


def discard(*frames: DataFrame) -> None:
    """Delete the files of frames made by :func:`stored` that nothing will read again."""
    for frame in frames:
        frame.stored_at.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(frame.stored_at, True)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in jobs that run inside this block.

    For rows that hold whole texts or sets, of which Spark and its Python worker keep several copies.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, now = spark.conf.get(name, None), int(spark.conf.get(name))
    spark.conf.set(name, min(now, rows) if now > 0 else rows)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as make it differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
