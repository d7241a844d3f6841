"""Laws of the keyed generators: shares, ranges, edge values and independence from partitioning."""

import datetime as dt
import math

from pyspark.sql import functions as F

from opsight.operators import calls as C
from opsight.plans.call_model import generate_calls


def test_injection_share_and_bounds(spark):
    df = spark.range(100_000).withColumnRenamed("id", "call_id").withColumn("handle_time_sec", F.lit(300.0))
    out = C.inject_anomalies(df, 0.10, 42).cache()
    share = out.agg(F.avg("injected_label")).first()[0]
    assert abs(share - 0.10) <= 0.005
    bad = out.filter(((F.col("injected_label") == 1) & ~F.col("injected_handle_sec").between(1800.0, 3000.0))
                     | ((F.col("injected_label") == 0) & (F.col("injected_handle_sec") != 300.0)))
    assert bad.count() == 0
    assert out.filter((F.col("injected_label") == 1) != (F.col("injected_reason") == "ExtremeLongHandleTime")).count() == 0


def test_draws_ignore_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "call_id").withColumn("call_type", F.lit("BILLING"))
    a = C.category_durations(df.repartition(3), 42).select("call_id", "base_handle_sec", "base_km_sec")
    b = C.category_durations(df.repartition(11), 42).select("call_id", "base_handle_sec", "base_km_sec")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.filter(~F.col("base_handle_sec").between(300, 720) | ~F.col("base_km_sec").between(30, 240)).count() == 0
    assert a.agg(F.min("base_handle_sec"), F.max("base_handle_sec")).first() == (300, 720)


def test_unknown_call_type_gives_nulls(spark):
    df = spark.createDataFrame([(1, "OTHER"), (2, None)], "call_id long, call_type string")
    assert [tuple(r)[2:] for r in C.category_durations(df).collect()] == [(None, None), (None, None)]


def test_usage_count_edges(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([0.0, 60.0, 60.01, None] * 50)], "call_id long, km_time_sec double")
    rows = C.usage_counts(df).collect()
    for r in rows:
        s = [0.0, 60.0, 60.01, None][r.call_id % 4]
        if s is None:
            assert r.searches is None and r.articles is None
        elif s == 0:
            assert (r.searches, r.articles) == (0, 0)
        elif s == 60.0:
            assert 1 <= r.searches <= 3 and 1 <= r.articles <= 2
        else:
            assert 2 <= r.searches <= 4 and 1 <= r.articles <= 2


def test_tenure_factor_examples(spark):
    df = spark.createDataFrame([(1, 1, 100.0, None), (2, 50, 100.0, 1.0), (3, 60, 333.33, 10.01)],
                               "call_id long, agent_tenure_months int, handle_time_sec double, km_time_sec double")
    out = {r.call_id: r for r in C.tenure_adjust(df).collect()}
    assert [out[i].tenure_factor for i in (1, 2, 3)] == [1.49, 1.0, 0.9]
    assert out[1].adjusted_handle_sec == 149.0 and out[1].adjusted_km_sec is None
    assert out[3].adjusted_handle_sec == 300.0 and out[3].adjusted_km_sec == 9.01


def test_calendar_and_split_edges(spark):
    days = [dt.datetime(2024, 8, 31, 23, 59, 59), dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 31, 12), dt.datetime(2024, 11, 1), None]
    df = spark.createDataFrame([(i, d, 10.5, 20) for i, d in enumerate(days)],
                               "call_id long, call_start_ts timestamp_ntz, handle_time_sec double, after_call_work_sec int")
    out = {r.call_id: r for r in C.with_split(C.with_calendar(C.with_end_time(df))).collect()}
    assert [out[i].dataset_split for i in range(5)] == ["TRAIN", "TEST", "TEST", "PROD", "PROD"]
    assert out[0].call_end_ts == dt.datetime(2024, 9, 1, 0, 0, 30)  # 30.5 s rounds half up to 31 s
    assert out[1].day_of_week == 0 and out[1].hour_of_day == 0  # 2024-09-01 is a Sunday
    assert out[4].call_end_ts is None and out[4].year_month is None


def test_generated_calls_are_capped(spark):
    calls = generate_calls(spark.range(20_000).withColumnRenamed("id", "call_id"), 42, anomaly_rate=0.5).cache()
    assert calls.count() == 20_000
    assert calls.filter("is_anomaly = 1").count() == 2_000
    assert calls.filter("is_anomaly = 1 and anomaly_reason != 'ExtremeLongHandleTime'").count() == 0
    assert calls.filter(~F.col("agent_id").between(1, 500) | F.col("call_start_ts").isNull()).count() == 0
