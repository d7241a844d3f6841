"""Reporting views over scored PROD calls: the anomaly base, top-k lists and summaries.

Every view starts from a *base*: one row per PROD call with its calendar month, its score
and the 0/1 prediction. The base comes either from a fitted model's stored scores
(:func:`scored_base`) or from a fixed stand-in score (:func:`standin_base`) used to check
the reports without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.textmodels import CALL_METRICS
from opsight.operators import calls as C

BASE_INPUT = ["call_id", "call_start_ts", "agent_id", "call_type", "channel", "call_handle_type",
              "handle_time_sec", "km_time_sec", "hold_time_sec", "is_anomaly", "anomaly_reason"]

ANOMALY_BASE_COLUMNS = ["call_id", "call_date", "year_month", "agent_id", "call_type", "channel",
                        "call_handle_type", "handle_time_sec", "km_time_sec", "true_label_is_anomaly",
                        "true_anomaly_reason", "pred_is_anomaly", "anomaly_score"]

TOP_COLUMNS = ["year_month", "agent_id", "call_id", "call_date", "call_type", "channel", "handle_time_sec",
               "km_time_sec", "pred_is_anomaly", "anomaly_score", "true_label_is_anomaly",
               "true_anomaly_reason", "rn"]


def _base_frame(prod: DataFrame) -> DataFrame:
    return prod.withColumns({
        "call_date": F.to_date("call_start_ts"),
        "year_month": F.date_format("call_start_ts", "yyyy-MM"),
        "true_label_is_anomaly": F.col("is_anomaly"),
        "true_anomaly_reason": F.col("anomaly_reason"),
    })


def standin_base(calls: DataFrame) -> DataFrame:
    """PROD calls, one per call_id, scored with the fixed stand-in score."""
    prod = C.split_calls(calls, "PROD", BASE_INPUT[1:])
    return C.with_standin_score(_base_frame(prod))


def scored_base(calls: DataFrame, scores: DataFrame) -> DataFrame:
    """PROD calls joined to stored model scores (call_id, pred_is_anomaly, anomaly_score)."""
    prod = C.split_calls(calls, "PROD", BASE_INPUT[1:])
    return _base_frame(prod).join(scores.select("call_id", "pred_is_anomaly", "anomaly_score"), "call_id", "inner")


def anomaly_base(base: DataFrame) -> DataFrame:
    return base.select(*ANOMALY_BASE_COLUMNS)


def review_queue(base: DataFrame) -> DataFrame:
    """Predicted anomalous PROD calls for quality review."""
    return base.filter(F.col("pred_is_anomaly") == 1).select(
        "call_id", "agent_id", "year_month", "call_type", "channel", "handle_time_sec", "anomaly_score",
        "true_label_is_anomaly")


def top_anomalies(base: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """The k highest-scoring flagged calls per (year_month, group_col), ties by smaller call_id.

    The filter on the rank is a literal, so Spark applies a partial per-group limit before
    the shuffle and a hot group sends at most k rows per task.
    """
    w = Window.partitionBy("year_month", group_col).orderBy(F.col("anomaly_score").desc(), F.col("call_id").asc())
    flagged = base.filter(F.col("pred_is_anomaly") == 1)
    ranked = flagged.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
    return ranked.select(*TOP_COLUMNS)


def mean_score(base: DataFrame):
    """Mean anomaly score; exact for fixed-point scores that carry ``anomaly_score_units``."""
    if "anomaly_score_units" in base.columns:
        return F.sum("anomaly_score_units").cast("double") / (
            F.count(F.lit(1)).cast("double") * F.lit(float(C.SCORE_UNITS_PER_ONE)))
    return F.avg("anomaly_score")


def _summary_aggs(with_match: bool, mean):
    total = F.count(F.lit(1))
    pred = F.sum("pred_is_anomaly").cast("bigint")
    true = F.sum("true_label_is_anomaly").cast("bigint")
    aggs = [
        total.alias("total_calls"),
        pred.alias("pred_anomaly_count"),
        (pred / total).alias("pred_anomaly_rate"),
        mean.alias("avg_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        true.alias("true_anomaly_count"),
        (true / total).alias("true_anomaly_rate"),
    ]
    if with_match:
        aggs.append(F.count_if(F.col("pred_is_anomaly") == F.col("true_label_is_anomaly")).alias("match_count"))
    return aggs


def month_summary(base: DataFrame, group_col: str, with_match: bool = False) -> DataFrame:
    """Predicted and true anomaly counts and rates per (year_month, group_col)."""
    return base.groupBy("year_month", group_col).agg(*_summary_aggs(with_match, mean_score(base)))


def monthly_overview(base: DataFrame) -> DataFrame:
    """Total calls and predicted anomaly rate per month plus an overall ('all') row."""
    total = F.count(F.lit(1))
    pred = F.sum("pred_is_anomaly").cast("bigint")
    out = base.rollup("year_month").agg(
        F.grouping_id().alias("_g"), total.alias("total_calls"), pred.alias("anomaly_count"),
        (pred / total).alias("anomaly_rate"))
    return out.select(F.when(F.col("_g") == 1, "all").otherwise("month").alias("level"),
                      "year_month", "total_calls", "anomaly_count", "anomaly_rate")


def agent_month_matrix(base: DataFrame, months: tuple[str, ...] = ("2024-11", "2024-12")) -> DataFrame:
    """Predicted anomaly rate laid out as agents (rows) by the given months (columns)."""
    rate = (F.sum("pred_is_anomaly") / F.count(F.lit(1))).alias("rate")
    wide = base.filter(F.col("year_month").isNotNull()).groupBy("agent_id").pivot("year_month", list(months)).agg(rate)
    return wide.select("agent_id", *[F.col(f"`{m}`").alias("m" + m.replace("-", "_")) for m in months])


def calltype_channel_summary(base: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    pred = F.sum("pred_is_anomaly").cast("bigint")
    return base.groupBy("call_type", "channel").agg(
        total.alias("total_calls"), pred.alias("pred_anomaly_count"), (pred / total).alias("pred_anomaly_rate"),
        F.sum("true_label_is_anomaly").cast("bigint").alias("true_anomaly_count"))


PAYLOAD_FIELDS = ["call_id", "agent_id", "year_month", "call_type", "channel", "handle_time_sec",
                  "km_time_sec", "hold_time_sec", "anomaly_score"]


def usual_metrics(calls: DataFrame) -> dict[str, float]:
    """The median of each time metric over the given calls; metrics without values are left out."""
    medians = calls.agg(*[F.percentile_approx(m, 0.5).alias(m) for m in CALL_METRICS]).first()
    return {m: float(v) for m, v in medians.asDict().items() if v}


def anomaly_payloads(base: DataFrame, usual: dict[str, float] | None = None) -> DataFrame:
    """Each flagged call's metrics as a JSON object for an explanation prompt.

    With ``usual`` values given, each object holds them, too, for comparison.
    """
    flagged = base.filter(F.col("pred_is_anomaly") == 1)
    known = [F.struct(*[F.lit(v).alias(m) for m, v in usual.items()]).alias("usual")] if usual else []
    return flagged.select("call_id", F.to_json(F.struct(*PAYLOAD_FIELDS, *known)).alias("payload"))


def agent_month_stats(base: DataFrame) -> DataFrame:
    """Per (month, agent): calls, predicted rate and mean handle time."""
    total = F.count(F.lit(1))
    return base.filter(F.col("year_month").isNotNull()).groupBy("year_month", "agent_id").agg(
        total.alias("total_calls"),
        (F.sum("pred_is_anomaly") / total).alias("pred_anomaly_rate"),
        F.avg("handle_time_sec").alias("avg_handle_time_sec"))


def agent_month_payload(base: DataFrame) -> DataFrame:
    """One JSON array per month of agent statistics, by rate descending then agent ascending.

    Calls are first reduced to one row per (month, agent), so each month's array holds one
    entry per agent, never per call.
    """
    stats = agent_month_stats(base)
    entry = F.struct((-F.col("pred_anomaly_rate")).alias("k_rate"), F.col("agent_id").alias("k_agent"),
                     "year_month", "agent_id", "total_calls", "pred_anomaly_rate", "avg_handle_time_sec")
    per_month = stats.groupBy("year_month").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    objects = F.transform("entries", lambda e: F.struct(
        e["year_month"].alias("year_month"), e["agent_id"].alias("agent_id"), e["total_calls"].alias("total_calls"),
        e["pred_anomaly_rate"].alias("pred_anomaly_rate"), e["avg_handle_time_sec"].alias("avg_handle_time_sec")))
    return per_month.select("year_month", F.to_json(objects).alias("payload"))


def latest_explanations(explanations: DataFrame) -> DataFrame:
    """The explanation with the greatest explanation_ts per call."""
    latest = explanations.groupBy("call_id").agg(
        F.max_by(F.struct("explanation_ts", "model_name", "anomaly_explanation"), "explanation_ts").alias("e"))
    return latest.select("call_id", "e.explanation_ts", "e.model_name", "e.anomaly_explanation")


def anomaly_with_explanation(base: DataFrame, explanations: DataFrame) -> DataFrame:
    """Every base call with its latest stored explanation, if any."""
    latest = latest_explanations(explanations.join(base.select("call_id"), "call_id", "left_semi"))
    return base.select("call_id", "agent_id", "year_month", "pred_is_anomaly", "anomaly_score").join(
        latest, "call_id", "left")
