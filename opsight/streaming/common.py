"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsight.session import work_path
from opsight.sources.tables import stream_glob, table_path


def source_path(tables_dir: str, name: str) -> str:
    return stream_glob(table_path(tables_dir, name))


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one source, so reruns resume instead of restarting."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:10]
    return work_path(spark, "streams", job, digest)


def with_trigger(writer: DataStreamWriter, schedule: str | None) -> DataStreamWriter:
    """A processing-time schedule such as '1 minute', or None to drain what waits and stop."""
    if schedule is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=schedule)


def await_query(query: StreamingQuery, schedule: str | None) -> StreamingQuery:
    if schedule is None:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink folder, or an empty frame of ``schema`` when nothing was written yet."""
    from opsight.session import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
