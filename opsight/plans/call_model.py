"""Whole jobs of the call-anomaly workload: generation, label preparation, model fit,
scoring, reporting views and model reload.

Stored outputs (split tables, the fitted model, scored calls, reports) live below the
shared folder named by ``spark.checkpoint.dir``, under ``opsight/calls``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions import draws
from opsight.operators import calls as C
from opsight.operators import isolation_forest as IF
from opsight.operators import metrics as M
from opsight.operators import reports as R
from opsight.plans.call_reports import cap_labels, label_counts, label_share
from opsight.session import cut_lineage, data_path, path_exists
from opsight.sources.tables import read_table, write_table

log = logging.getLogger("opsight.calls")

MODEL_NAME = "isolation-forest-200"
N_TREES, MAX_SAMPLES, CONTAMINATION, SEED = 200, 256, 0.10, 42


def model_path(spark: SparkSession, tables_dir: str) -> str:
    return data_path(spark, tables_dir, "calls", "model")


def scored_path(spark: SparkSession, tables_dir: str) -> str:
    return data_path(spark, tables_dir, "calls", "scored")


# ---------------------------------------------------------------- generation

def generate_calls(keys: DataFrame, seed: int = 42, anomaly_rate: float = 0.10, cap_rate: float = 0.10) -> DataFrame:
    """A labelled synthetic call table with one call per ``call_id`` of ``keys``.

    Every field is a keyed draw on call_id, so the table does not depend on partitioning:
    start time over 2024, agent, customer and tenure, weighted call type, handle type and
    channel, type-dependent durations scaled by tenure, planted long-handle anomalies,
    knowledge-base usage, outcome flags and calendar fields; labels are then capped.
    """
    k = "call_id"
    start = F.timestamp_add("SECOND", draws.uniform_int(k, "start", 0, 365 * 24 * 60 * 60, seed),
                            F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    base = keys.select("call_id").distinct().select(
        "call_id",
        start.alias("call_start_ts"),
        draws.uniform_int(k, "agent", 1, 500, seed).cast("bigint").alias("agent_id"),
        draws.uniform_int(k, "customer", 1, 100_000, seed).cast("bigint").alias("customer_id"),
        draws.weighted_choice(draws.uniform(k, "channel", seed), C.CHANNEL_WEIGHTS).alias("channel"),
        draws.weighted_choice(draws.uniform(k, "call_type", seed), C.CALL_TYPE_WEIGHTS).alias("call_type"),
        draws.weighted_choice(draws.uniform(k, "handle_type", seed), C.HANDLE_TYPE_WEIGHTS).alias("call_handle_type"),
        draws.uniform_int(k, "tenure", 1, 60, seed).alias("agent_tenure_months"),
        draws.uniform_int(k, "wrap_up", 30, 180, seed).alias("after_call_work_sec"),
        draws.uniform_int(k, "hold", 0, 300, seed).alias("hold_time_sec"),
    )
    df = C.category_durations(base, seed)
    df = df.withColumns({"handle_time_sec": F.col("base_handle_sec").cast("double"),
                         "km_time_sec": F.col("base_km_sec").cast("double")})
    df = C.tenure_adjust(df).withColumns({"handle_time_sec": F.col("adjusted_handle_sec"),
                                          "km_time_sec": F.col("adjusted_km_sec")})
    df = C.inject_anomalies(df, anomaly_rate, seed).withColumns({
        "handle_time_sec": F.col("injected_handle_sec"), "is_anomaly": F.col("injected_label"),
        "anomaly_reason": F.col("injected_reason")})
    df = C.usage_counts(df, seed).withColumns({"km_search_count": F.col("searches"), "km_articles_viewed": F.col("articles")})
    df = C.with_outcomes(C.with_calendar(C.with_end_time(df)))
    df = df.select("call_id", "call_start_ts", "call_end_ts", "call_date", "year_month", "day_of_week", "hour_of_day",
                   "agent_id", "customer_id", "channel", "call_type", "call_handle_type", "agent_tenure_months",
                   "handle_time_sec", "after_call_work_sec", "hold_time_sec", "km_time_sec", "km_search_count",
                   "km_articles_viewed", "is_resolved", "is_escalated", "is_anomaly", "anomaly_reason")
    return cap_labels(df, cap_rate, seed)


def generate_call_dataset(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic labelled calls, one per call number of the landed call table."""
    return generate_calls(read_table(spark, tables_dir, "calls").select("call_id"), seed)


# ---------------------------------------------------------------- label preparation

def prepare_labels(calls: DataFrame, out_path: str, rate: float = 0.10, seed: int = 42) -> dict:
    """Cap labels, add calendar fields and split, and store the splits partitioned by split.

    Returns the label reports before and after the cap and the per-split shares.
    """
    # checkpointed once: the report, the cap's counts, its selection and the write all read it
    distinct = cut_lineage(C.distinct_calls(calls))
    before = label_counts(distinct)
    capped = C.with_split(C.with_calendar(cap_labels(distinct, rate, seed)))
    write_table(capped, out_path, partition_by=["dataset_split"])
    stored = calls.sparkSession.read.parquet(out_path)
    reports = {"labels_before": before, "labels_after": label_counts(stored), "split_shares": label_share(stored)}
    for name, df in reports.items():
        log.info("%s: %s", name, [r.asDict() for r in df.collect()])
    return {"stored": stored, **reports}


def call_label_preparation(spark: SparkSession, tables_dir: str, rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Cap labels at a tenth, split by date and store TRAIN, TEST and PROD."""
    out = prepare_labels(read_table(spark, tables_dir, "calls"), data_path(spark, tables_dir, "calls", "splits"), rate, seed)
    return out["stored"].select("call_id", "is_anomaly", "anomaly_reason", "dataset_split")


# ---------------------------------------------------------------- model fit and scoring

def feature_table(calls: DataFrame, out_path: str) -> DataFrame:
    """Distinct calls with calendar fields and split, stored partitioned by split."""
    prepared = C.with_split(C.with_calendar(C.distinct_calls(calls)))
    write_table(prepared, out_path, partition_by=["dataset_split"])
    return calls.sparkSession.read.parquet(out_path)


def fit_model(train: DataFrame, seed: int = SEED) -> IF.IsolationForestModel:
    return IF.fit(train, C.CALL_FEATURES, "call_id", N_TREES, MAX_SAMPLES, CONTAMINATION, seed, MODEL_NAME)


def run_anomaly_job(spark: SparkSession, calls: DataFrame, root: str, seed: int = SEED) -> dict:
    """Fit on TRAIN, evaluate on TEST, save the model, score and store PROD, publish views.

    Outputs go below ``root``: prepared calls, model, TEST scores and report, PROD scores.
    """
    prepared = feature_table(calls, f"{root}/prepared")
    train = prepared.filter(F.col("dataset_split") == "TRAIN")
    model = fit_model(train, seed)
    model.save(spark, f"{root}/model")
    test_path = f"{root}/test_scores"
    write_table(model.transform(prepared.filter(F.col("dataset_split") == "TEST")).select(
        "call_id", "is_anomaly", "pred_is_anomaly", "anomaly_score"), test_path)
    test = spark.read.parquet(test_path)
    report = M.classification_report(test.filter(F.col("anomaly_score").isNotNull()), "is_anomaly", "pred_is_anomaly")
    auc = M.roc_auc(test, "is_anomaly", "anomaly_score")
    write_table(report, f"{root}/test_report")
    write_table(auc, f"{root}/test_auc")
    prod = model.transform(prepared.filter(F.col("dataset_split") == "PROD"))
    scored = prod.select("call_id", *C.CALL_FEATURES, "pred_is_anomaly", "anomaly_score")
    write_table(scored, f"{root}/scored")
    stored = spark.read.parquet(f"{root}/scored")
    base = R.scored_base(calls, stored)
    views = {
        "anomaly_base": R.anomaly_base(base),
        "top_anomalies_per_agent": R.top_anomalies(base, "agent_id"),
        "top_anomalies_per_calltype": R.top_anomalies(base, "call_type"),
        "agent_month_summary": R.month_summary(base, "agent_id", with_match=True),
        "calltype_month_summary": R.month_summary(base, "call_type"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    log.info("test report: %s; auc: %s", [r.asDict() for r in spark.read.parquet(f"{root}/test_report").collect()],
             spark.read.parquet(f"{root}/test_auc").first())
    return {"model": model, "scored": stored, "views": views}


def call_anomaly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole anomaly job; returns the stored PROD scores."""
    out = run_anomaly_job(spark, read_table(spark, tables_dir, "calls"), data_path(spark, tables_dir, "calls"))
    return out["scored"].select("call_id", "pred_is_anomaly", "anomaly_score")


def isolation_forest_fit(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the forest on complete TRAIN calls, save it, and score those calls."""
    calls = read_table(spark, tables_dir, "calls")
    train = C.with_calendar(C.split_calls(calls, "TRAIN"))
    complete = train.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in C.CALL_FEATURES]) == 0)
    model = fit_model(complete, seed)
    model.save(spark, data_path(spark, tables_dir, "calls", "fit_model"))
    return model.transform(complete).select("call_id", "anomaly_score", "pred_is_anomaly")


def saved_model(spark: SparkSession, tables_dir: str) -> IF.IsolationForestModel:
    """The model saved by the anomaly job, running the job first when none is stored."""
    if not (path_exists(spark, f"{model_path(spark, tables_dir)}/meta")
            and path_exists(spark, f"{scored_path(spark, tables_dir)}/_SUCCESS")):
        call_anomaly_scoring(spark, tables_dir).count()
    return IF.IsolationForestModel.load(spark, model_path(spark, tables_dir))


def model_reload_rescoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved model and rescore PROD calls."""
    model = saved_model(spark, tables_dir)
    prod = C.with_calendar(C.split_calls(read_table(spark, tables_dir, "calls"), "PROD"))
    return model.transform(prod).select("call_id", "pred_is_anomaly", "anomaly_score")


def _model_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PROD calls with their forest scores (running the anomaly job if needed).

    Calls that landed after the job have no stored score yet; the saved model scores them here.
    """
    model = saved_model(spark, tables_dir)
    calls, stored = read_table(spark, tables_dir, "calls"), spark.read.parquet(scored_path(spark, tables_dir))
    return R.scored_base(calls, all_scores(calls, stored, model))


def all_scores(calls: DataFrame, stored: DataFrame, model: IF.IsolationForestModel) -> DataFrame:
    """Stored scores, and new ones for the PROD calls that have none."""
    columns = ["call_id", "pred_is_anomaly", "anomaly_score"]
    new = C.with_calendar(C.split_calls(calls, "PROD")).join(stored.select("call_id"), "call_id", "left_anti")
    return stored.select(columns).unionByName(model.transform(new).select(columns))


def model_top_anomalies_per_agent(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 highest forest scores per month and agent among flagged PROD calls."""
    return R.top_anomalies(_model_base(spark, tables_dir), "agent_id", k)


def model_agent_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest-predicted and true anomalies per month and agent, with prediction-label matches."""
    return R.month_summary(_model_base(spark, tables_dir), "agent_id", with_match=True)


def model_calltype_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest-predicted and true anomalies per month and call type."""
    return R.month_summary(_model_base(spark, tables_dir), "call_type")


SCORED_CALL_COLUMNS = [
    "call_id", "call_start_ts", "call_end_ts", "call_date", "year_month", "day_of_week", "hour_of_day", "agent_id",
    "customer_id", "call_type", "call_handle_type", "channel", "agent_tenure_months", "handle_time_sec", "km_time_sec",
    "after_call_work_sec", "hold_time_sec", "km_search_count", "km_articles_viewed", "is_resolved", "is_escalated",
    "true_label_is_anomaly", "true_anomaly_reason", "pred_is_anomaly", "anomaly_score"]


def scored_call_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PROD call with all metrics, outcomes, labels and its forest score, published as the view ``scored_calls``."""
    model = saved_model(spark, tables_dir)
    calls, stored = read_table(spark, tables_dir, "calls"), spark.read.parquet(scored_path(spark, tables_dir))
    prod = C.with_outcomes(C.with_end_time(C.with_calendar(C.split_calls(calls, "PROD")))).withColumnsRenamed(
        {"is_anomaly": "true_label_is_anomaly", "anomaly_reason": "true_anomaly_reason"})
    view = prod.join(all_scores(calls, stored, model), "call_id").select(*SCORED_CALL_COLUMNS)
    view.createOrReplaceTempView("scored_calls")
    return view
