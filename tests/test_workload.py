"""Calls in progress at once and repeated escalations."""

import datetime as dt

from opsight.operators import workload
from opsight.plans import call_monitoring as Q
from tests.conftest import assert_same

DAY = dt.datetime(2024, 5, 1)


def test_reports_match_reference_sql(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert_same(Q.concurrent_calls(spark, tables), tables, Q.CONCURRENT_CALLS_SQL)
        assert_same(Q.repeated_escalations(spark, tables), tables, Q.REPEATED_ESCALATIONS_SQL)


def test_calls_that_follow_each_other_are_never_two_at_once(spark):
    def at(hour, minute):
        return DAY.replace(hour=hour, minute=minute)

    rows = [("a", at(9, 50), at(10, 10)), ("a", at(10, 10), at(10, 20)), (None, at(1, 0), at(4, 0)), ("b", at(3, 0), at(3, 0))]
    calls = spark.createDataFrame(rows, "channel string, call_start_ts timestamp_ntz, call_end_ts timestamp_ntz")
    found = {(r["channel"], r["hour_start"].hour): (r["peak_calls"], round(r["mean_calls"], 9)) for r in workload.concurrent_calls(calls).collect()}
    assert found == {("a", 9): (1, round(1 / 6, 9)), ("a", 10): (1, round(1 / 3, 9)), (None, 1): (1, 1), (None, 2): (1, 1), (None, 3): (1, 1)}


def test_a_series_goes_on_after_exactly_seven_days(spark):
    late = dt.timedelta(microseconds=1)
    rows = [(1, 7, 1, DAY), (2, 7, 1, DAY + dt.timedelta(7)), (3, 7, 2, DAY + dt.timedelta(15)), (4, 8, 1, DAY), (5, 8, 1, DAY + dt.timedelta(7) + late)]
    calls = spark.createDataFrame([(*r, "ESCALATED") for r in rows] + [(6, 7, 1, DAY + dt.timedelta(11), "STANDARD")],
                                  "call_id long, customer_id long, agent_id long, call_start_ts timestamp_ntz, call_handle_type string")
    assert [(r["customer_id"], r["call_ids"], r["agents"]) for r in workload.repeated_escalations(calls).collect()] == [(7, [1, 2], 1)]
