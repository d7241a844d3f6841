"""Drift of features, agents that stand out, and forecasts of held-out days."""

import datetime as dt

from opsight.operators import forecast as FC
from opsight.operators.drift import distribution_drift
from opsight.plans import call_monitoring as Q
from tests.conftest import assert_same


def test_reports_match_reference_sql(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert_same(Q.call_feature_drift(spark, tables), tables, Q.CALL_FEATURE_DRIFT_SQL)
        assert_same(Q.agent_pattern_anomalies(spark, tables), tables, Q.AGENT_PATTERN_ANOMALIES_SQL)


def test_drift_of_small_distributions(spark):
    periods = {"old": [1, 2, 3, 4, None], "same": [4, 3, 2, 1], "half": [3, 4], "above": [5, 5, 9], "none": [None]}
    rows = [("f", p, None if v is None else float(v)) for p, values in periods.items() for v in values]
    found = distribution_drift(spark.createDataFrame(rows, "feature string, period string, value double"), list(periods), "old")
    assert {r["period"]: r["drift"] for r in found.collect()} == {"same": 0.0, "half": 0.5, "above": 1.0, "none": None}


def test_held_out_days_change_no_forecast_and_planted_patterns_are_found(spark):
    start = dt.date(2024, 1, 1)
    plan = [(start + dt.timedelta(days=i), 100.0 + 2 * i + 30 * (i % 7 == 5)) for i in range(100)]
    schema = "series_key string, ship_date date, total_quantity double"

    def run(rows):
        tested = FC.backtest(spark.createDataFrame(rows, schema))
        return {(r["series_key"], r["fold"], r["ds"]): r for r in tested.collect()}

    found = run([("a", *p) for p in plan] + [("one", start, 5.0)])
    assert len(found) == 31 and found["one", 1, start]["forecast"] is None
    assert all(abs(r["forecast"] / r["actual"] - 1) < 0.05 and r["lower"] <= r["forecast"] <= r["upper"]
               for key, r in found.items() if key[0] == "a")
    changed = run([("a", d, q if i < 90 else 1.0) for i, (d, q) in enumerate(plan)])
    assert all(abs(changed[key]["forecast"] - r["forecast"]) < 1e-6 for key, r in found.items() if key[0] == "a")
