"""Incremental refresh of the vector knowledge base from the order change log.

New inserts (action INSERT, not part of an update) are embedded and appended once each:
the stream drops change ids it has already seen (kept in the checkpointed state), and
each micro-batch is written to its own ``batch_id=N`` folder, so a batch replayed after a
failure overwrites its output. One run record per attempt at a batch goes to a run log. With a
processing-time schedule Spark starts a batch only when new files wait, so the job is idle
otherwise; without one it drains what waits and stops (a run on demand).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.functions.textmodels import local_backend
from opsight.operators import changelog as CL
from opsight.operators import text as TX
from opsight.session import path_exists
from opsight.sources import schemas
from opsight.streaming.common import await_query, job_root, read_output, source_path, with_trigger

KB_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("o_orderkey", T.LongType()),
    T.StructField("order_text", T.StringType()), T.StructField("order_vector", T.ArrayType(T.FloatType())),
    T.StructField("batch_id", T.LongType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("scheduled_time", T.TimestampType()), T.StructField("completed_time", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("batch_id", T.LongType())])


def start_refresh(spark: SparkSession, source: str, kb_path: str, log_path: str, checkpoint: str,
                  factory=local_backend, schedule: str | None = "1 minute", name: str = "knowledge_base_refresh",
                  max_files: int | None = None, dim: int = 768):
    """Start the refresh stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.ORDER_CHANGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    changes = reader.parquet(source)
    inserts = changes.filter(CL.is_new_insert()).dropDuplicates(["change_id"])
    rows = inserts.select("change_id", "o_orderkey", F.col("o_comment").alias("order_text"))
    run_id = uuid.uuid4().hex

    def process(batch: DataFrame, batch_id: int) -> None:
        scheduled = dt.datetime.now(dt.timezone.utc)
        state, error, count = "SUCCEEDED", None, 0
        try:
            out = batch.withColumn("order_vector", TX.embed(F.col("order_text"), dim, factory))
            out.write.mode("overwrite").parquet(f"{kb_path}/batch_id={batch_id}")
            count = spark.read.parquet(f"{kb_path}/batch_id={batch_id}").count()
        except Exception as err:
            state, error = "FAILED", f"{type(err).__name__}: {err}"
            raise
        finally:
            record = [(run_id, name, state, error, scheduled, dt.datetime.now(dt.timezone.utc), count, batch_id)]
            spark.createDataFrame(record, RUN_LOG_SCHEMA).drop("batch_id").coalesce(1).write.mode("append").parquet(
                f"{log_path}/batch_id={batch_id}")

    writer = with_trigger(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), schedule)
    return writer.start()


def refresh_paths(spark: SparkSession, tables_dir: str) -> dict:
    root = job_root(spark, "knowledge_base", tables_dir)
    return {"kb": f"{root}/kb", "log": f"{root}/run_log", "checkpoint": f"{root}/checkpoint"}


def knowledge_base_stream_refresh(spark: SparkSession, tables_dir: str, factory=local_backend,
                                  schedule: str | None = None) -> DataFrame:
    """Run the refresh over the change log (on demand by default) and return the base."""
    p = refresh_paths(spark, tables_dir)
    query = start_refresh(spark, source_path(tables_dir, "order_changes"), p["kb"], p["log"], p["checkpoint"],
                          factory, schedule)
    await_query(query, schedule)
    return read_output(spark, p["kb"], KB_SCHEMA).select("change_id", "o_orderkey", "order_text", "order_vector")


def refreshed_knowledge_base(spark: SparkSession, tables_dir: str, factory=local_backend) -> DataFrame:
    return knowledge_base_stream_refresh(spark, tables_dir, factory)


def ingest_run_log(spark: SparkSession, tables_dir: str, last: int = 10) -> DataFrame:
    """The last ``last`` refresh runs, newest first, each attempt of a batch on its own.

    A refresh runs first only where none has run yet.
    """
    if not path_exists(spark, refresh_paths(spark, tables_dir)["log"]):
        knowledge_base_stream_refresh(spark, tables_dir)
    runs = read_output(spark, refresh_paths(spark, tables_dir)["log"], RUN_LOG_SCHEMA)
    return runs.orderBy(F.col("scheduled_time").desc(), F.col("batch_id").desc()).limit(last).select(
        "query_id", "name", "state", "error_message", "scheduled_time", "completed_time")


def new_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change log's new inserts, each change once, into a sink; return the sink."""
    root = job_root(spark, "new_inserts", tables_dir)
    changes = spark.readStream.schema(schemas.ORDER_CHANGES).parquet(source_path(tables_dir, "order_changes"))
    out = changes.filter(CL.is_new_insert()).dropDuplicates(["change_id"]).select(
        "change_id", "o_orderkey", "o_comment", "changed_at")
    q = (out.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/out"))
    q.awaitTermination()
    return read_output(spark, f"{root}/out", "change_id bigint, o_orderkey bigint, o_comment string, changed_at timestamp_ntz")


NEW_INSERTS_SQL = """SELECT DISTINCT change_id, o_orderkey, o_comment, changed_at FROM order_changes
WHERE action = 'INSERT' AND is_update = false"""
