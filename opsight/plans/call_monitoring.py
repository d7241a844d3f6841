"""Monitoring of calls beside the anomaly model: drifting features and agents that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import calls as C
from opsight.operators import workload
from opsight.operators.drift import departures_from_mix, distribution_drift
from opsight.sources.tables import read_table

TRAIN = "train"


def call_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's call features have moved from the calls that the saved model was trained on."""
    calls = C.with_calendar(C.distinct_calls(read_table(spark, tables_dir, "calls"))).where("call_start_ts is not null")
    period = F.when(F.col("call_date") < F.lit(C.TRAIN_END).cast("date"), TRAIN).otherwise(F.col("year_month"))
    values = calls.select(period.alias("period"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in C.CALL_FEATURES])).alias("v")).select("period", "v.*")
    months = sorted(r[0] for r in calls.select(period).distinct().collect())  # as many as the calendar has
    drift = distribution_drift(values, sorted({TRAIN, *months}), TRAIN)
    return drift.select("feature", F.col("period").alias("year_month"), F.col("values").alias("month_values"),
                        F.col("base_mean").alias("train_mean"), F.col("mean").alias("month_mean"), "drift")


CALL_FEATURE_DRIFT_SQL = f"""WITH c AS (SELECT DISTINCT * FROM calls WHERE call_start_ts IS NOT NULL),
f AS (SELECT CASE WHEN call_start_ts < DATE '{C.TRAIN_END}' THEN 'train' ELSE strftime(call_start_ts, '%Y-%m') END AS p,
  unnest([{', '.join(f"{{'f': '{c}', 'x': CAST({ {'hour_of_day': 'hour(call_start_ts)', 'day_of_week': 'dayofweek(call_start_ts)'}.get(c, c) } AS DOUBLE)}}" for c in C.CALL_FEATURES)}]) AS u FROM c),
v AS (SELECT p, u.f AS feature, u.x AS x FROM f),
m AS (SELECT feature, p, count(x) AS n, avg(x) AS mean FROM v GROUP BY ALL),
t AS (SELECT * FROM m WHERE p = 'train'),
b AS (SELECT a.feature, a.p, v.x, v.p = 'train' AS old FROM m a JOIN v ON v.feature = a.feature AND v.p IN (a.p, 'train')
  WHERE a.p <> 'train' AND v.x IS NOT NULL),
s AS (SELECT feature, p, count(*) FILTER (WHERE old) OVER w / count(*) FILTER (WHERE old) OVER g
  - count(*) FILTER (WHERE NOT old) OVER w / count(*) FILTER (WHERE NOT old) OVER g AS gap FROM b
  WINDOW w AS (PARTITION BY feature, p ORDER BY x RANGE UNBOUNDED PRECEDING), g AS (PARTITION BY feature, p)),
d AS (SELECT feature, p, max(abs(gap)) AS drift FROM s GROUP BY ALL)
SELECT m.feature, m.p AS year_month, m.n AS month_values, t.mean AS train_mean, m.mean AS month_mean, d.drift
FROM m LEFT JOIN t ON m.feature = t.feature LEFT JOIN d ON m.feature = d.feature AND m.p = d.p WHERE m.p <> 'train'"""


def agent_pattern_anomalies(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Agents whose month shows misuse of the knowledge search or abnormal escalation, given their mix of calls."""
    calls = C.with_calendar(C.distinct_calls(read_table(spark, tables_dir, "calls"))).where("call_start_ts is not null")
    return departures_from_mix(calls, {
        "KmMisuse": F.col("km_time_sec"),
        "AbnormalEscalation": F.coalesce((F.col("call_handle_type") == "ESCALATED").cast("int"), F.lit(0))}, limit).select(
        "year_month", "agent_id", "anomaly_type", "calls", "observed", "expected", "z_score", "is_anomaly")


AGENT_PATTERN_ANOMALIES_SQL = """WITH c AS (SELECT DISTINCT * FROM calls WHERE call_start_ts IS NOT NULL),
x AS (SELECT strftime(call_start_ts, '%Y-%m') AS ym, agent_id, call_type, 'KmMisuse' AS a, km_time_sec AS x FROM c WHERE km_time_sec IS NOT NULL
  UNION ALL SELECT strftime(call_start_ts, '%Y-%m'), agent_id, call_type, 'AbnormalEscalation',
    CASE WHEN call_handle_type = 'ESCALATED' THEN 1 ELSE 0 END FROM c),
u AS (SELECT *, avg(x) OVER w AS m, var_pop(x) OVER w AS v FROM x WINDOW w AS (PARTITION BY a, ym, call_type)),
g AS (SELECT ym, agent_id, a, count(*) AS n, sum(x) AS o, sum(m) AS e, sum(v) AS v FROM u GROUP BY ALL)
SELECT ym AS year_month, agent_id, a AS anomaly_type, n AS calls, o AS observed, e AS expected,
  CASE WHEN v > 1e-12 THEN (o - e) / sqrt(v) END AS z_score,
  CASE WHEN v > 1e-12 AND abs((o - e) / sqrt(v)) > 3 THEN 1 ELSE 0 END AS is_anomaly FROM g"""


def concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many calls are in progress at once per channel and hour, to plan how many agents are needed."""
    calls = C.distinct_calls(read_table(spark, tables_dir, "calls"), ["channel", "call_start_ts", "handle_time_sec", "after_call_work_sec"])
    return workload.concurrent_calls(C.with_end_time(calls))


CONCURRENT_CALLS_SQL = """WITH c AS (SELECT DISTINCT call_id, channel, call_start_ts AS s, call_start_ts
    + to_seconds(CAST(round(CAST(handle_time_sec AS DECIMAL(14,2)) + after_call_work_sec, 0) AS BIGINT)) AS e FROM calls),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM c WHERE e > s),
p AS (SELECT channel, h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e FROM h WHERE h < e),
n AS (SELECT a.channel, a.h, a.s, count(*) AS n FROM (SELECT DISTINCT channel, h, s FROM p) a
  JOIN p b ON a.channel IS NOT DISTINCT FROM b.channel AND a.h = b.h AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
m AS (SELECT channel, h, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS mean FROM p GROUP BY ALL)
SELECT m.channel, m.h AS hour_start, max(n.n) AS peak_calls, m.mean AS mean_calls
FROM m JOIN n ON m.channel IS NOT DISTINCT FROM n.channel AND m.h = n.h GROUP BY m.channel, m.h, m.mean"""


def repeated_escalations(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Customers whose calls escalate again and again within days, for supervisors to follow up."""
    calls = C.distinct_calls(read_table(spark, tables_dir, "calls"), ["customer_id", "agent_id", "call_start_ts", "call_handle_type"])
    return workload.repeated_escalations(calls, days)


REPEATED_ESCALATIONS_SQL = """WITH c AS (SELECT DISTINCT call_id, customer_id, agent_id, call_start_ts AS s FROM calls
  WHERE call_handle_type = 'ESCALATED' AND customer_id IS NOT NULL AND call_start_ts IS NOT NULL),
g AS (SELECT *, coalesce(s > lag(s) OVER w + INTERVAL 7 DAY, true) AS new FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY s, call_id)),
n AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY customer_id ORDER BY s, call_id) AS series FROM g)
SELECT customer_id, min(s) AS first_call_ts, max(s) AS last_call_ts, count(*) AS escalations, count(DISTINCT agent_id) AS agents,
  list(call_id ORDER BY s, call_id) AS call_ids FROM n GROUP BY customer_id, series HAVING count(*) > 1"""
