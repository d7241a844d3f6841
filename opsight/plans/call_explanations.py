"""Generated explanations of anomalous calls and monthly pattern narratives.

Both send compact JSON built by Spark (one object per flagged call, or one array of agent
statistics per month) to a text model through the batch operators of
:mod:`opsight.operators.text`, and store the replies before anything reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.textmodels import EXPLAIN_INSTRUCTION, LocalTextBackend
from opsight.operators import reports as R
from opsight.operators import text as TX
from opsight.session import data_path
from opsight.sources.tables import append_table, read_table, write_table

PATTERN_INSTRUCTION = ("You are a contact-centre operations lead. From these agent statistics for one month, name the "
                       "agents most at risk, the patterns behind their anomalies and the interventions to take.")


def explain_calls(payloads: DataFrame, model_name: str, run_time: dt.datetime) -> DataFrame:
    """One explanation row per payload, stamped with the run time and model name."""
    factory = lambda: LocalTextBackend(model_name)
    out = payloads.withColumn("r", TX.complete(TX.prompt(EXPLAIN_INSTRUCTION, F.col("payload")), factory))
    return out.select("call_id", F.lit(run_time).cast("timestamp_ntz").alias("explanation_ts"),
                      F.lit(model_name).alias("model_name"), F.col("r.value").alias("anomaly_explanation"))


def explain_anomalies(spark: SparkSession, tables_dir: str, model_name: str = "local-rules-v1") -> DataFrame:
    """Explain every flagged PROD call and append the rows of this run to the explanations store."""
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = explain_calls(R.anomaly_payloads(R.standin_base(read_table(spark, tables_dir, "calls"))), model_name, run_time)
    staged = data_path(spark, tables_dir, "calls", "explanation_runs", run_time.strftime("%Y%m%dT%H%M%S%f"))
    write_table(rows, staged)
    this_run = spark.read.parquet(staged)
    append_table(this_run, data_path(spark, tables_dir, "calls", "explanations"))
    return this_run


def summarize_patterns(spark: SparkSession, tables_dir: str, model_name: str = "local-rules-v1") -> DataFrame:
    """A narrative per month from that month's agent anomaly statistics."""
    factory = lambda: LocalTextBackend(model_name)
    payload = R.agent_month_payload(R.standin_base(read_table(spark, tables_dir, "calls")))
    out = payload.withColumn("r", TX.complete(TX.prompt(PATTERN_INSTRUCTION, F.col("payload")), factory)).select(
        "year_month", F.col("r.value").alias("narrative"), F.col("r.error").alias("error"), F.lit(model_name).alias("model_name"))
    path = data_path(spark, tables_dir, "calls", "pattern_summaries")
    write_table(out, path)
    return spark.read.parquet(path)
