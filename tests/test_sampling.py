"""Exact-size selection: exact counts, independence from partitioning, and agreement with a full sort."""

import pytest
from pyspark.sql import functions as F

from opsight.functions import draws
from opsight.operators.sampling import number_copies, select_smallest
from opsight.plans.call_reports import cap_labels


@pytest.mark.parametrize("k,small,rows_hint", [(0, 50, None), (1, 50, None), (137, 50, None), (137, 10_000, 1000),
                                                (999, 7, None), (1000, 50, 1000), (5000, 50, None)])
def test_selects_the_k_smallest_draws(spark, k, small, rows_hint):
    df = spark.range(1000).withColumnRenamed("id", "key")
    got = select_smallest(df.repartition(5), k, "key", "t", 7, small=small, buckets=16, rows=rows_hint)
    chosen = sorted(r.key for r in got.filter("selected").collect())
    ranked = df.withColumn("h", draws.hash32("key", "t", 7)).orderBy("h", "key").limit(min(k, 1000))
    assert chosen == sorted(r.key for r in ranked.collect())


def test_cap_keeps_a_tenth(spark):
    rows = [(i, 1 if i < 30 else 0, "ExtremeLongHandleTime" if i < 30 else "Normal", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "call_id long, is_anomaly int, anomaly_reason string, handle_time_sec double")
    out = cap_labels(df, 0.10, 42)
    assert out.filter("is_anomaly = 1").count() == 10
    assert out.filter("is_anomaly = 1 and call_id >= 30").count() == 0
    assert sorted(r.handle_time_sec for r in out.collect()) == [float(i) for i in range(100)]
    few = cap_labels(df.withColumn("is_anomaly", F.when(F.col("call_id") < 4, 1).otherwise(0)), 0.10, 42)
    assert few.filter("is_anomaly = 1").count() == 4


def test_number_copies_keeps_the_multiset(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 2 + [(None,)], "v string")
    out = number_copies(df, block=2)
    assert sorted((r.v or "", r.copy_index) for r in out.collect()) == sorted(
        [("a", i) for i in range(5)] + [("b", 0), ("b", 1), ("", 0)])
