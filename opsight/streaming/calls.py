"""Incremental scoring of newly landed calls with the saved isolation-forest model, with or without explanations.

The model is loaded once per run. Calls already scored are dropped by the stream's
de-duplication state on call_id, and each micro-batch is written to its own folder, so
a restart neither repeats nor loses calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.textmodels import EXPLAIN_INSTRUCTION, local_backend
from opsight.operators import calls as C
from opsight.operators import reports as R
from opsight.operators import text as TX
from opsight.operators.isolation_forest import IsolationForestModel
from opsight.session import path_exists
from opsight.sources import schemas
from opsight.sources.tables import read_table
from opsight.streaming.common import await_query, job_root, read_output, source_path, with_trigger

SCORED_SCHEMA = "call_id bigint, pred_is_anomaly int, anomaly_score double, model_name string, batch_id bigint"
EXPLANATION_SCHEMA = "call_id bigint, explanation_ts timestamp_ntz, model_name string, anomaly_explanation string"
FILES_A_BATCH = 1000


def scored_calls(spark: SparkSession, source: str, model: IsolationForestModel, max_files: int | None = None) -> DataFrame:
    """Stream of landed calls, each once, with calendar fields, score and prediction."""
    reader = spark.readStream.schema(schemas.CALLS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    landed = reader.parquet(source).dropDuplicates(["call_id"])
    return (C.with_calendar(landed).withColumn("anomaly_score", model.score_column(spark))
            .withColumn("pred_is_anomaly", F.when(F.col("anomaly_score") > 0, 1).otherwise(0)))


def start_scoring(spark: SparkSession, source: str, model: IsolationForestModel, out: str, checkpoint: str,
                  schedule: str | None = None, max_files: int | None = None):
    rows = scored_calls(spark, source, model, max_files).select(
        "call_id", "pred_is_anomaly", "anomaly_score", F.lit(model.name).alias("model_name"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = with_trigger(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), schedule)
    return writer.start()


def start_explaining(spark: SparkSession, source: str, model: IsolationForestModel, scores: str, explanations: str,
                     checkpoint: str, usual: dict[str, float] | None = None, factory=local_backend,
                     schedule: str | None = None, max_files: int | None = FILES_A_BATCH):
    """Score landed calls and explain the flagged ones; returns the query.

    A batch is written to the scored table first and explained from there. If the job fails in
    between, the repeated batch replaces its own scores. Explanations that were stored complete
    aren't asked for again. ``usual`` gives the text model typical metrics to compare with.
    """
    rows = scored_calls(spark, source, model, max_files).select(*R.PAYLOAD_FIELDS, "pred_is_anomaly")
    instruction = TX.prompt(EXPLAIN_INSTRUCTION, F.col("payload"))

    def process(batch: DataFrame, batch_id: int) -> None:
        stored, explained = f"{scores}/batch_id={batch_id}", f"{explanations}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(stored)  # always, as it also moves the stream's state on
        if path_exists(spark, f"{explained}/_SUCCESS"):
            return
        flagged = R.anomaly_payloads(spark.read.schema(batch.schema).parquet(stored), usual)
        replies = flagged.withColumn("reply", TX.complete(instruction, factory))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        replies.select("call_id", F.lit(now).cast("timestamp_ntz").alias("explanation_ts"),
                       F.lit(TX.backend_name(factory)).alias("model_name"),
                       F.col("reply.value").alias("anomaly_explanation")).write.mode("overwrite").parquet(explained)

    writer = with_trigger(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), schedule)
    return writer.start()


def incremental_call_scoring(spark: SparkSession, tables_dir: str, schedule: str | None = None) -> DataFrame:
    """Score newly landed calls with the saved forest, each call once; returns the scored table."""
    from opsight.plans.call_model import saved_model
    model = saved_model(spark, tables_dir)
    root = job_root(spark, "call_scoring", tables_dir)
    q = start_scoring(spark, source_path(tables_dir, "calls"), model, f"{root}/scored", f"{root}/checkpoint", schedule)
    await_query(q, schedule)
    return read_output(spark, f"{root}/scored", SCORED_SCHEMA).select("call_id", "pred_is_anomaly", "anomaly_score", "model_name")


def score_and_explain_calls(spark: SparkSession, tables_dir: str, factory=local_backend, schedule: str | None = None) -> DataFrame:
    """Score newly landed calls, explain the flagged ones and store both; returns all calls with what was said of them."""
    from opsight.plans.call_model import saved_model
    model = saved_model(spark, tables_dir)
    root = job_root(spark, "call_explaining", tables_dir)
    usual = R.usual_metrics(C.split_calls(read_table(spark, tables_dir, "calls"), "TRAIN"))
    query = start_explaining(spark, source_path(tables_dir, "calls"), model, f"{root}/scored", f"{root}/explanations",
                             f"{root}/checkpoint", usual, factory, schedule)
    await_query(query, schedule)
    # both tables also have their batch's number as a column once a batch was stored
    scored = read_output(spark, f"{root}/scored", SCORED_SCHEMA).select("call_id", "pred_is_anomaly", "anomaly_score")
    explained = read_output(spark, f"{root}/explanations", EXPLANATION_SCHEMA).drop("batch_id")
    return scored.join(explained, "call_id", "left")
