"""Call-table queries against their DuckDB reference SQL, on the odd and smallest tables."""

import pytest
from pyspark.sql import functions as F

from opsight.plans import call_explanations as E
from opsight.plans import call_reports as Q
from tests.conftest import assert_same

CASES = [
    (Q.category_durations, Q.CATEGORY_DURATIONS_SQL),
    (Q.tenure_adjust, Q.TENURE_ADJUST_SQL),
    (Q.inject_anomalies, Q.INJECT_ANOMALIES_SQL),
    (Q.usage_counts, Q.USAGE_COUNTS_SQL),
    (Q.call_calendar, Q.CALL_CALENDAR_SQL),
    (Q.time_split, Q.TIME_SPLIT_SQL),
    (Q.call_outcomes, Q.CALL_OUTCOMES_SQL),
    (Q.call_features, Q.CALL_FEATURES_SQL),
    (Q.split_counts, Q.SPLIT_COUNTS_SQL),
    (Q.cap_label_share, Q.CAP_LABEL_SHARE_SQL),
    (Q.label_distribution, Q.LABEL_DISTRIBUTION_SQL),
    (Q.label_share_per_split, Q.LABEL_SHARE_PER_SPLIT_SQL),
    (Q.anomaly_base, Q.ANOMALY_BASE_SQL),
    (Q.review_queue, Q.REVIEW_QUEUE_SQL),
    (Q.top_anomalies_per_agent, Q.TOP_ANOMALIES_PER_AGENT_SQL),
    (Q.top_anomalies_per_calltype, Q.TOP_ANOMALIES_PER_CALLTYPE_SQL),
    (Q.agent_month_summary, Q.AGENT_MONTH_SUMMARY_SQL),
    (Q.calltype_month_summary, Q.CALLTYPE_MONTH_SUMMARY_SQL),
    (Q.monthly_overview, Q.MONTHLY_OVERVIEW_SQL),
    (Q.agent_month_matrix, Q.AGENT_MONTH_MATRIX_SQL),
    (Q.calltype_channel_summary, Q.CALLTYPE_CHANNEL_SUMMARY_SQL),
    (Q.anomaly_with_explanation, Q.ANOMALY_WITH_EXPLANATION_SQL),
    (Q.latest_call_explanations, Q.LATEST_CALL_EXPLANATIONS_SQL),
    (Q.classification_report, Q.CLASSIFICATION_REPORT_SQL),
    (Q.roc_auc, Q.ROC_AUC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_json_payloads_match_reference_fields(spark, odd_dir):
    import json
    from tests.conftest import duck
    got = {r.call_id: json.loads(r.payload) for r in Q.anomaly_payloads(spark, odd_dir).collect()}
    con = duck(odd_dir)
    cur = con.execute(Q.ANOMALY_PAYLOAD_FIELDS_SQL)
    names = [d[0] for d in cur.description]
    want = {row[0]: dict(zip(names, row)) for row in cur.fetchall()}
    assert set(got) == set(want)
    for cid, obj in want.items():
        for k, v in obj.items():
            g = got[cid].get(k)
            assert (g is None and v is None) or (isinstance(v, float) and abs(g - v) < 1e-9) or g == v


def test_month_payload_order(spark, odd_dir):
    import json
    from tests.conftest import duck
    got = {r.year_month: json.loads(r.payload) for r in Q.agent_month_payload(spark, odd_dir).collect()}
    stats = duck(odd_dir).execute(Q.AGENT_MONTH_STATS_SQL).fetchall()
    for month, arr in got.items():
        rows = sorted((r for r in stats if r[0] == month), key=lambda r: (-r[3], r[1]))
        assert [e["agent_id"] for e in arr] == [r[1] for r in rows]
        assert all(abs(e["pred_anomaly_rate"] - r[3]) < 1e-12 and e["total_calls"] == r[2] for e, r in zip(arr, rows))


def test_documented_examples(spark):
    from opsight.operators import metrics as M
    from opsight.operators import reports as R
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert M.roc_auc(df, "y", "s").first().asDict() == {"auc": 0.875, "positives": 2, "negatives": 2}
    assert M.roc_auc(df.filter("y = 1"), "y", "s").first().auc is None
    base = spark.createDataFrame([("2024-11", 1, p, t, 0.5) for p, t in [(1, 1), (1, 0), (0, 0), (0, 0)]],
                                 "year_month string, agent_id long, pred_is_anomaly int, true_label_is_anomaly int, anomaly_score double")
    row = R.month_summary(base, "agent_id", with_match=True).first()
    assert (row.pred_anomaly_rate, row.true_anomaly_rate, row.match_count) == (0.5, 0.25, 3)
    rep = {r["class"]: r for r in M.classification_report(spark.createDataFrame([(1, 1), (0, 1), (0, 0), (0, 0)], "y int, p int"), "y", "p").collect()}
    assert rep["1"].precision == 0.5 and rep["1"].recall == 1.0 and rep["0"].support == 3 and rep["accuracy"].f1_score == 0.75
    empty = {r["class"]: r for r in M.classification_report(spark.createDataFrame([(0, 0)], "y int, p int"), "y", "p").collect()}
    assert empty["1"].precision == 0.0 and empty["1"].f1_score == 0.0


def test_top_k_ties_and_unflagged(spark):
    from opsight.operators import reports as R
    rows = [(i, "2024-11", 7, 1, 0.3) for i in range(12)] + [(99, "2024-11", 7, 0, 0.9)]
    base = spark.createDataFrame(rows, "call_id long, year_month string, agent_id long, pred_is_anomaly int, anomaly_score double")
    for c in ["call_date", "call_type", "channel", "handle_time_sec", "km_time_sec", "true_label_is_anomaly", "true_anomaly_reason"]:
        base = base.withColumn(c, F.lit(None).cast("string"))
    out = R.top_anomalies(base, "agent_id").orderBy("rn").collect()
    assert [r.call_id for r in out] == list(range(10)) and [r.rn for r in out] == list(range(1, 11))


def test_auc_matches_mllib_on_ties(spark):
    import random
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from opsight.operators import metrics as M
    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.3), float(rnd.randint(0, 40)) / 10) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label double, score double").repartition(6)
    ours = M.roc_auc(df.withColumn("y", F.col("label").cast("int")), "y", "score", ranges=5).first().auc
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0).evaluate(df)
    assert abs(ours - mllib) < 1e-12


def test_explanations_name_a_metric_and_narratives_name_agents(spark, odd_dir):
    told = E.explain_anomalies(spark, odd_dir)
    assert told.count() > 0 and told.where("anomaly_explanation not like '%Coaching: %' or anomaly_explanation is null").count() == 0
    months = E.summarize_patterns(spark, odd_dir)
    assert months.count() > 0 and months.where("narrative not like 'Most at risk: agent %' or narrative is null").count() == 0
