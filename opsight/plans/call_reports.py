"""Named queries over the call table: derived fields, label statistics and anomaly reports.

Reports that need a score and are checked without a fitted model use the stand-in score
``(handle_time_sec - 1700) / 1000`` (flagged when positive); the model-driven versions are
in :mod:`opsight.plans.call_model`. Each ``*_SQL`` constant states the same result in DuckDB
SQL over tables registered under their names, and serves as a reference in tests.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.draws import duck_hash32
from opsight.operators import calls as C
from opsight.operators import metrics as M
from opsight.operators import reports as R
from opsight.operators.sampling import select_smallest
from opsight.sources.tables import read_table


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "calls")


# Shared DuckDB fragments: distinct calls, and the PROD base with the stand-in score.
_DISTINCT = "c AS (SELECT DISTINCT * FROM calls)"
_BASE = """c AS (SELECT DISTINCT * FROM calls),
b AS (
  SELECT *, CAST(call_start_ts AS DATE) AS call_date, strftime(call_start_ts, '%Y-%m') AS year_month,
         (handle_time_sec - 1700) / 1000 AS anomaly_score,
         CASE WHEN (handle_time_sec - 1700) / 1000 > 0 THEN 1 ELSE 0 END AS pred_is_anomaly,
         is_anomaly AS true_label_is_anomaly, anomaly_reason AS true_anomaly_reason
  FROM c WHERE call_start_ts IS NULL OR CAST(call_start_ts AS DATE) >= DATE '2024-11-01')"""
_SPLIT = """CASE WHEN CAST(call_start_ts AS DATE) < DATE '2024-09-01' THEN 'TRAIN'
            WHEN CAST(call_start_ts AS DATE) < DATE '2024-11-01' THEN 'TEST' ELSE 'PROD' END"""


# ---------------------------------------------------------------- derived fields

def category_durations(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Base handle and knowledge-search seconds drawn from per-call-type ranges."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["call_type"])
    return C.category_durations(calls, seed).select("call_id", "call_type", "base_handle_sec", "base_km_sec")


def _duck_durations() -> str:
    h, k = [], []
    for ctype, ((hlo, hhi), (klo, khi)) in C.CALL_TYPE_DURATIONS.items():
        h.append(f"WHEN '{ctype}' THEN {hlo} + (({duck_hash32('call_id', 'base_handle')} * {hhi - hlo + 1}) >> 32)")
        k.append(f"WHEN '{ctype}' THEN {klo} + (({duck_hash32('call_id', 'base_km')} * {khi - klo + 1}) >> 32)")
    return (f"WITH {_DISTINCT} SELECT call_id, call_type, CAST(CASE call_type {' '.join(h)} END AS INTEGER) AS base_handle_sec, "
            f"CAST(CASE call_type {' '.join(k)} END AS INTEGER) AS base_km_sec FROM c")


CATEGORY_DURATIONS_SQL = _duck_durations()


def tenure_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle and knowledge-search seconds scaled by the clamped tenure factor."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["agent_tenure_months", "handle_time_sec", "km_time_sec"])
    return C.tenure_adjust(calls).select("call_id", "tenure_factor", "adjusted_handle_sec", "adjusted_km_sec")


TENURE_ADJUST_SQL = f"""WITH {_DISTINCT}, f AS (
  SELECT call_id, handle_time_sec, km_time_sec,
         CASE WHEN agent_tenure_months IS NOT NULL THEN
           CAST(least(150, greatest(90, 150 - agent_tenure_months)) AS DECIMAL(5,0)) / 100 END AS fac FROM c)
SELECT call_id, CAST(fac AS DOUBLE) AS tenure_factor,
       CAST(round(CAST(handle_time_sec AS DECIMAL(14,2)) * CAST(fac AS DECIMAL(5,2)), 2) AS DOUBLE) AS adjusted_handle_sec,
       CAST(round(CAST(km_time_sec AS DECIMAL(14,2)) * CAST(fac AS DECIMAL(5,2)), 2) AS DOUBLE) AS adjusted_km_sec
FROM f"""


def inject_anomalies(spark: SparkSession, tables_dir: str, rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Inflated handle time and anomaly label on a random share ``rate`` of calls."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["handle_time_sec"])
    return C.inject_anomalies(calls, rate, seed).select("call_id", "injected_handle_sec", "injected_label", "injected_reason")


INJECT_ANOMALIES_SQL = f"""WITH {_DISTINCT}, d AS (
  SELECT call_id, handle_time_sec, {duck_hash32('call_id', 'anomaly')} / 4294967296.0 < 0.10 AS hit,
         600 + (({duck_hash32('call_id', 'anomaly_extra')} * 1201) >> 32) AS extra FROM c)
SELECT call_id, CAST(CASE WHEN hit THEN handle_time_sec * 4 + extra ELSE handle_time_sec END AS DOUBLE) AS injected_handle_sec,
       CASE WHEN hit THEN 1 ELSE 0 END AS injected_label,
       CASE WHEN hit THEN 'ExtremeLongHandleTime' ELSE 'Normal' END AS injected_reason
FROM d"""


def usage_counts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Knowledge-search and article counts derived from the time spent searching."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["km_time_sec"])
    return C.usage_counts(calls, seed).select("call_id", "searches", "articles")


USAGE_COUNTS_SQL = f"""WITH {_DISTINCT}
SELECT call_id,
  CAST(CASE WHEN km_time_sec IS NULL THEN NULL WHEN km_time_sec = 0 THEN 0 ELSE greatest(1, CAST(ceil(km_time_sec / 60) AS INTEGER)
       + CAST(({duck_hash32('call_id', 'searches')} * 3) >> 32 AS INTEGER)) END AS INTEGER) AS searches,
  CAST(CASE WHEN km_time_sec IS NULL THEN NULL WHEN km_time_sec = 0 THEN 0 ELSE greatest(1, CAST(ceil(km_time_sec / 120) AS INTEGER)
       + CAST(({duck_hash32('call_id', 'articles')} * 2) >> 32 AS INTEGER)) END AS INTEGER) AS articles
FROM c"""


def call_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End time, date, month key, weekday (Sunday = 0) and hour of each call."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["call_start_ts", "handle_time_sec", "after_call_work_sec"])
    out = C.with_calendar(C.with_end_time(calls))
    return out.select("call_id", "call_start_ts", "call_end_ts", "call_date", "year_month", "day_of_week", "hour_of_day")


CALL_CALENDAR_SQL = f"""WITH {_DISTINCT}
SELECT call_id, call_start_ts,
  call_start_ts + to_seconds(CAST(round(CAST(handle_time_sec AS DECIMAL(14,2)) + after_call_work_sec, 0) AS BIGINT)) AS call_end_ts,
  CAST(call_start_ts AS DATE) AS call_date, strftime(call_start_ts, '%Y-%m') AS year_month,
  CAST(dayofweek(call_start_ts) AS INTEGER) AS day_of_week, CAST(hour(call_start_ts) AS INTEGER) AS hour_of_day
FROM c"""


def time_split(spark: SparkSession, tables_dir: str, train_end: str = C.TRAIN_END, test_end: str = C.TEST_END) -> DataFrame:
    """TRAIN / TEST / PROD label of each call by two exclusive date cut-offs."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["call_start_ts"])
    return C.with_split(calls, train_end, test_end).select("call_id", "call_date", "dataset_split")


TIME_SPLIT_SQL = f"""WITH {_DISTINCT}
SELECT call_id, CAST(call_start_ts AS DATE) AS call_date, {_SPLIT} AS dataset_split FROM c"""


def call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved and escalated flags from handle type and anomaly label."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["call_handle_type", "is_anomaly"])
    return C.with_outcomes(calls).select("call_id", "is_resolved", "is_escalated")


CALL_OUTCOMES_SQL = f"""WITH {_DISTINCT}
SELECT call_id,
  CASE WHEN call_handle_type = 'ABANDONED' OR is_anomaly = 1 THEN 0 ELSE 1 END AS is_resolved,
  CASE WHEN call_handle_type = 'ESCALATED' OR is_anomaly = 1 THEN 1 ELSE 0 END AS is_escalated
FROM c"""


def call_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine anomaly features of each call as one ordered array."""
    cols = ["call_start_ts"] + [f for f in C.CALL_FEATURES if f not in ("hour_of_day", "day_of_week")]
    calls = C.distinct_calls(_calls(spark, tables_dir), cols)
    return C.with_features(C.with_calendar(calls)).select("call_id", "features")


CALL_FEATURES_SQL = f"""WITH {_DISTINCT}
SELECT call_id, [CAST(handle_time_sec AS DOUBLE), km_time_sec, after_call_work_sec, hold_time_sec, km_search_count,
  km_articles_viewed, agent_tenure_months, hour(call_start_ts), dayofweek(call_start_ts)]::DOUBLE[] AS features FROM c"""


# ---------------------------------------------------------------- labels and splits

def cap_labels(calls: DataFrame, rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Keep at most floor(rate x calls) anomaly labels, chosen uniformly at random.

    ``calls`` must hold one row per call_id. Surplus anomalies become label 0 with reason
    'Normal'; nothing else changes and no 0 becomes 1.
    """
    counts = calls.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_anomaly") == 1).alias("m")).first()
    n, m = counts["n"], counts["m"]
    k = math.floor(Fraction(str(rate)) * n)
    if m <= k:
        return calls
    chosen = select_smallest(calls.filter(F.col("is_anomaly") == 1).select("call_id"), k, "call_id", "label_cap", seed, rows=m)
    keep = chosen.filter("selected").select("call_id", F.lit(True).alias("__keep"))
    out = calls.join(keep, "call_id", "left")
    relabel = (F.col("is_anomaly") == 1) & F.col("__keep").isNull()
    return out.withColumns({
        "is_anomaly": F.when(relabel, F.lit(0)).otherwise(F.col("is_anomaly")),
        "anomaly_reason": F.when(relabel, F.lit(C.NORMAL_REASON)).otherwise(F.col("anomaly_reason")),
    }).drop("__keep")


def cap_label_share(spark: SparkSession, tables_dir: str, rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Anomaly labels capped at a share ``rate`` of all calls."""
    calls = C.distinct_calls(_calls(spark, tables_dir), ["is_anomaly", "anomaly_reason", "handle_time_sec"])
    return cap_labels(calls, rate, seed).select("call_id", "is_anomaly", "anomaly_reason", "handle_time_sec")


def _duck_cap(extra: str) -> str:
    h = duck_hash32("call_id", "label_cap")
    return f"""WITH {_DISTINCT},
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_anomaly = 1) AS m FROM c),
r AS (SELECT call_id, row_number() OVER (ORDER BY h, call_id) AS rk FROM (SELECT call_id, {h} AS h FROM c WHERE is_anomaly = 1)),
x AS (SELECT c.*, (c.is_anomaly = 1 AND t.m > t.n // 10 AND r.rk > t.n // 10) AS relabel
      FROM c CROSS JOIN t LEFT JOIN r ON c.call_id = r.call_id)
SELECT call_id, CASE WHEN relabel THEN 0 ELSE is_anomaly END AS is_anomaly,
       CASE WHEN relabel THEN 'Normal' ELSE anomaly_reason END AS anomaly_reason, {extra} FROM x"""


CAP_LABEL_SHARE_SQL = _duck_cap("handle_time_sec")
CALL_LABEL_PREPARATION_SQL = _duck_cap(_SPLIT + " AS dataset_split")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of calls per dataset split."""
    calls = C.with_split(C.distinct_calls(_calls(spark, tables_dir), ["call_start_ts"]))
    return calls.groupBy("dataset_split").agg(F.count(F.lit(1)).alias("calls"))


SPLIT_COUNTS_SQL = f"WITH {_DISTINCT} SELECT {_SPLIT} AS dataset_split, CAST(count(*) AS BIGINT) AS calls FROM c GROUP BY 1"


def _pct(part: str, whole: str):
    # 100 x part / whole rounded half up to 2 decimals, in exact integer arithmetic
    return (F.expr(f"(20000 * {part} + {whole}) div (2 * {whole})") / F.lit(100.0)).cast("double")


def label_counts(calls: DataFrame) -> DataFrame:
    """Count and percent of calls per (is_anomaly, anomaly_reason); ``calls`` is one row per call."""
    per = calls.groupBy("is_anomaly", "anomaly_reason").agg(F.count(F.lit(1)).alias("calls"))
    # the grouped result has one row per label pair, so a whole-frame window over it is tiny
    per = per.withColumn("__n", F.sum("calls").over(Window.partitionBy(F.lit(1))))
    return per.select("is_anomaly", "anomaly_reason", "calls", _pct("calls", "__n").alias("pct"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent of all calls per anomaly label."""
    return label_counts(C.distinct_calls(_calls(spark, tables_dir), ["is_anomaly", "anomaly_reason"]))


LABEL_DISTRIBUTION_SQL = f"""WITH {_DISTINCT}, g AS (SELECT is_anomaly, anomaly_reason, count(*) AS calls FROM c GROUP BY ALL)
SELECT is_anomaly, anomaly_reason, CAST(calls AS BIGINT) AS calls,
  ((20000 * calls + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c))) / 100.0 AS pct FROM g"""


def label_share(calls_with_split: DataFrame) -> DataFrame:
    """Each label's count and percent within its dataset split."""
    per = calls_with_split.groupBy("dataset_split", "is_anomaly").agg(F.count(F.lit(1)).alias("calls"))
    per = per.withColumn("__n", F.sum("calls").over(Window.partitionBy("dataset_split")))
    return per.select("dataset_split", "is_anomaly", "calls", _pct("calls", "__n").alias("pct_of_split"))


def label_share_per_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent of each anomaly label within each dataset split."""
    calls = C.with_split(C.distinct_calls(_calls(spark, tables_dir), ["call_start_ts", "is_anomaly"]))
    return label_share(calls)


LABEL_SHARE_PER_SPLIT_SQL = f"""WITH {_DISTINCT}, s AS (SELECT {_SPLIT} AS dataset_split, is_anomaly FROM c),
g AS (SELECT dataset_split, is_anomaly, count(*) AS calls FROM s GROUP BY ALL),
t AS (SELECT *, sum(calls) OVER (PARTITION BY dataset_split) AS n FROM g)
SELECT dataset_split, is_anomaly, CAST(calls AS BIGINT) AS calls, ((20000 * calls + n) // (2 * n)) / 100.0 AS pct_of_split FROM t"""


# ---------------------------------------------------------------- stand-in anomaly reports

def _base(spark, tables_dir):
    return R.standin_base(_calls(spark, tables_dir))


def anomaly_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PROD calls with score, prediction and the true labels renamed."""
    return R.anomaly_base(_base(spark, tables_dir))


ANOMALY_BASE_SQL = f"""WITH {_BASE}
SELECT call_id, call_date, year_month, agent_id, call_type, channel, call_handle_type, handle_time_sec, km_time_sec,
       true_label_is_anomaly, true_anomaly_reason, pred_is_anomaly, anomaly_score FROM b"""


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted anomalous PROD calls for quality review."""
    return R.review_queue(_base(spark, tables_dir))


REVIEW_QUEUE_SQL = f"""WITH {_BASE}
SELECT call_id, agent_id, year_month, call_type, channel, handle_time_sec, anomaly_score, true_label_is_anomaly
FROM b WHERE pred_is_anomaly = 1"""


def top_anomalies_per_agent(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 highest-scoring predicted anomalies per month and agent."""
    return R.top_anomalies(_base(spark, tables_dir), "agent_id", k)


def top_anomalies_per_calltype(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 highest-scoring predicted anomalies per month and call type."""
    return R.top_anomalies(_base(spark, tables_dir), "call_type", k)


def _duck_top(group: str) -> str:
    return f"""WITH {_BASE}, r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month, {group} ORDER BY anomaly_score DESC, call_id) AS INTEGER) AS rn
  FROM b WHERE pred_is_anomaly = 1)
SELECT year_month, agent_id, call_id, call_date, call_type, channel, handle_time_sec, km_time_sec, pred_is_anomaly,
       anomaly_score, true_label_is_anomaly, true_anomaly_reason, rn FROM r WHERE rn <= 10"""


TOP_ANOMALIES_PER_AGENT_SQL = _duck_top("agent_id")
TOP_ANOMALIES_PER_CALLTYPE_SQL = _duck_top("call_type")


def agent_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and true anomalies per month and agent, with prediction-label matches."""
    return R.month_summary(_base(spark, tables_dir), "agent_id", with_match=True)


def calltype_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and true anomalies per month and call type."""
    return R.month_summary(_base(spark, tables_dir), "call_type")


def _duck_summary(group: str, match: bool) -> str:
    extra = ", CAST(count(*) FILTER (WHERE pred_is_anomaly = true_label_is_anomaly) AS BIGINT) AS match_count" if match else ""
    return f"""WITH {_BASE}
SELECT year_month, {group}, CAST(count(*) AS BIGINT) AS total_calls, CAST(sum(pred_is_anomaly) AS BIGINT) AS pred_anomaly_count,
  sum(pred_is_anomaly) / count(*) AS pred_anomaly_rate,
  CAST(sum(CAST(round((handle_time_sec - 1700) * 100) AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 100000) AS avg_anomaly_score,
  max(anomaly_score) AS max_anomaly_score, CAST(sum(true_label_is_anomaly) AS BIGINT) AS true_anomaly_count,
  sum(true_label_is_anomaly) / count(*) AS true_anomaly_rate{extra}
FROM b GROUP BY year_month, {group}"""


AGENT_MONTH_SUMMARY_SQL = _duck_summary("agent_id", True)
CALLTYPE_MONTH_SUMMARY_SQL = _duck_summary("call_type", False)


def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total calls and predicted anomaly rate per month and overall."""
    return R.monthly_overview(_base(spark, tables_dir))


MONTHLY_OVERVIEW_SQL = f"""WITH {_BASE}
SELECT 'month' AS level, year_month, CAST(count(*) AS BIGINT) AS total_calls, CAST(sum(pred_is_anomaly) AS BIGINT) AS anomaly_count,
  sum(pred_is_anomaly) / count(*) AS anomaly_rate FROM b GROUP BY year_month
UNION ALL
SELECT 'all', NULL, CAST(count(*) AS BIGINT), CAST(sum(pred_is_anomaly) AS BIGINT), sum(pred_is_anomaly) / count(*) FROM b"""


def agent_month_matrix(spark: SparkSession, tables_dir: str, months: tuple[str, ...] = ("2024-11", "2024-12")) -> DataFrame:
    """Predicted anomaly rate as agents by months."""
    return R.agent_month_matrix(_base(spark, tables_dir), months)


AGENT_MONTH_MATRIX_SQL = f"""WITH {_BASE}
SELECT agent_id,
  CASE WHEN count(*) FILTER (WHERE year_month = '2024-11') > 0 THEN
    sum(pred_is_anomaly) FILTER (WHERE year_month = '2024-11') / count(*) FILTER (WHERE year_month = '2024-11') END AS m2024_11,
  CASE WHEN count(*) FILTER (WHERE year_month = '2024-12') > 0 THEN
    sum(pred_is_anomaly) FILTER (WHERE year_month = '2024-12') / count(*) FILTER (WHERE year_month = '2024-12') END AS m2024_12
FROM b WHERE year_month IS NOT NULL GROUP BY agent_id"""


def calltype_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and predicted anomalies per call type and channel."""
    return R.calltype_channel_summary(_base(spark, tables_dir))


CALLTYPE_CHANNEL_SUMMARY_SQL = f"""WITH {_BASE}
SELECT call_type, channel, CAST(count(*) AS BIGINT) AS total_calls, CAST(sum(pred_is_anomaly) AS BIGINT) AS pred_anomaly_count,
  sum(pred_is_anomaly) / count(*) AS pred_anomaly_rate, CAST(sum(true_label_is_anomaly) AS BIGINT) AS true_anomaly_count
FROM b GROUP BY call_type, channel"""


def anomaly_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each predicted anomalous PROD call's metrics as a JSON object."""
    return R.anomaly_payloads(_base(spark, tables_dir))


ANOMALY_PAYLOAD_FIELDS_SQL = f"""WITH {_BASE}
SELECT call_id, agent_id, year_month, call_type, channel, handle_time_sec, km_time_sec, hold_time_sec, anomaly_score
FROM b WHERE pred_is_anomaly = 1"""


def agent_month_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's agent statistics as one ordered JSON array."""
    return R.agent_month_payload(_base(spark, tables_dir))


AGENT_MONTH_STATS_SQL = f"""WITH {_BASE}
SELECT year_month, agent_id, count(*) AS total_calls, sum(pred_is_anomaly) / count(*) AS pred_anomaly_rate,
  avg(handle_time_sec) AS avg_handle_time_sec FROM b WHERE year_month IS NOT NULL GROUP BY ALL"""


def anomaly_with_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PROD call of the base with its latest stored explanation, if any."""
    return R.anomaly_with_explanation(_base(spark, tables_dir), read_table(spark, tables_dir, "explanations"))


ANOMALY_WITH_EXPLANATION_SQL = f"""WITH {_BASE}, e AS (
  SELECT * FROM (SELECT DISTINCT * FROM explanations)
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY explanation_ts DESC) = 1)
SELECT b.call_id, agent_id, year_month, pred_is_anomaly, anomaly_score, e.explanation_ts, e.model_name, e.anomaly_explanation
FROM b LEFT JOIN e ON b.call_id = e.call_id"""


# ---------------------------------------------------------------- evaluation

def _test_rows(spark, tables_dir):
    test = C.split_calls(_calls(spark, tables_dir), "TEST", ["handle_time_sec", "is_anomaly"])
    return C.with_standin_score(test)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the TEST split (stand-in predictions)."""
    return M.classification_report(_test_rows(spark, tables_dir), "is_anomaly", "pred_is_anomaly")


CLASSIFICATION_REPORT_SQL = """WITH c AS (SELECT DISTINCT * FROM calls
  WHERE CAST(call_start_ts AS DATE) >= DATE '2024-09-01' AND CAST(call_start_ts AS DATE) < DATE '2024-11-01'),
p AS (SELECT is_anomaly AS y, CASE WHEN (handle_time_sec - 1700) / 1000 > 0 THEN 1 ELSE 0 END AS yhat FROM c),
k AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0)::DOUBLE AS tn FROM p),
r AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM k),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END,
  CAST(n AS BIGINT) FROM f"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the stand-in score on the TEST split."""
    return M.roc_auc(_test_rows(spark, tables_dir), "is_anomaly", "anomaly_score")


ROC_AUC_SQL = """WITH c AS (SELECT DISTINCT * FROM calls
  WHERE CAST(call_start_ts AS DATE) >= DATE '2024-09-01' AND CAST(call_start_ts AS DATE) < DATE '2024-11-01'),
s AS (SELECT (handle_time_sec - 1700) / 1000 AS score, is_anomaly AS y FROM c),
r AS (SELECT y, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM s),
k AS (SELECT sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rsum,
             count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives FROM k"""


def train_score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.90 quantile of TRAIN stand-in scores, per call type and overall."""
    train = C.with_standin_score(C.split_calls(_calls(spark, tables_dir), "TRAIN", ["call_type", "handle_time_sec"]))
    q = M.score_quantile(train, "anomaly_score", 0.90, "call_type")
    return q.select("call_type", "threshold", F.col("rows").alias("train_calls"))


def latest_call_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per explained call with its most recent stored explanation, for review screens."""
    return R.latest_explanations(read_table(spark, tables_dir, "explanations"))


LATEST_CALL_EXPLANATIONS_SQL = """SELECT call_id, explanation_ts, model_name, anomaly_explanation
FROM (SELECT DISTINCT * FROM explanations)
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY explanation_ts DESC) = 1"""
