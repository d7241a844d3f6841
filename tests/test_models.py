"""Laws of the warranty model jobs and the incremental call scorer."""

import os
import tempfile

from pyspark.sql import functions as F

from opsight.operators import calls as C
from opsight.operators import isolation_forest as IF
from opsight.operators import warranty as W
from opsight.plans import warranty as Q
from opsight.plans.call_model import all_scores, generate_calls
from opsight.streaming.calls import start_scoring


def test_features_layout(spark):
    rows = [("V1", 1.0, 2000.0, "b"), ("V2", None, 1900.0, "a"), ("V3", 2.0, 1800.0, None)]
    frame = spark.createDataFrame(rows, "vin string, vibration_x_g double, fuel_rail_pressure_psi double, fuel_pump_supplier string")
    levels = W.supplier_levels(frame)
    assert levels == ["a", "b"]
    out = {r.vin: r for r in W.with_features(frame, levels).collect()}
    assert out["V1"].features == [1.0, 2000.0, 0.0, 1.0]
    assert out["V2"].features == [None, 1900.0, 1.0, 0.0]
    assert out["V3"].features == [2.0, 1800.0, 0.0, 0.0]
    assert out["V1"].feature_names == ["vibration_x_g", "fuel_rail_pressure_psi", "supplier_a", "supplier_b"]


def test_forest_beats_the_majority_and_ranks_failures_higher(spark, odd_dir):
    test = Q.random_forest_fit(spark, odd_dir).cache()
    acc, failed_share = test.agg(F.avg((F.col("predicted") == F.col("has_failed")).cast("double")), F.avg("has_failed")).first()
    assert acc >= max(failed_share, 1 - failed_share)
    assert test.filter(~F.col("probability").between(0.0, 1.0)).count() == 0
    scored = Q.warranty_failure_model(spark, odd_dir)
    assert scored.count() == Q.training_frame(spark, odd_dir).count()
    means = {r[0]: r[1] for r in scored.groupBy("has_failed").agg(F.avg("failure_probability")).collect()}
    assert means[1] > means[0]
    nulls = Q.training_frame(spark, odd_dir).filter("fuel_rail_pressure_psi is null or vibration_x_g is null").count()
    assert scored.filter("failure_probability is null").count() == nulls


def test_calls_without_a_stored_score_are_scored(spark, odd_dir):
    calls = C.distinct_calls(spark.read.parquet(os.path.join(odd_dir, "calls.parquet")))
    prod = C.with_calendar(C.split_calls(calls, "PROD"))
    model = IF.fit(prod.dropDuplicates(["call_id"]), C.CALL_FEATURES, "call_id", n_trees=10, max_samples=32)
    early = model.transform(prod.filter("call_id % 2 = 0"))
    found = all_scores(calls, early, model).select("call_id").distinct()
    assert found.count() == prod.select("call_id").distinct().count() > early.select("call_id").distinct().count()


def test_silver_refresh_counts(spark, odd_dir):
    out = {r.table_name: r for r in Q.warranty_silver_refresh(spark, odd_dir).collect()}
    assert out["telemetry"].rows_in == out["telemetry"].rows_out
    assert out["vehicles"].rows_out == Q.silver_vehicles(spark, odd_dir).count()


def test_missing_claims_give_an_empty_claims_table(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="noclaims-", dir="/tmp")
    for t in ("vehicles", "telemetry"):
        spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    assert Q.silver_claims(spark, folder).count() == 0
    assert Q.training_join(spark, folder).filter("has_failed != 0").count() == 0


def test_stream_scores_equal_batch_scores(spark):
    root = tempfile.mkdtemp(prefix="score-", dir="/tmp")
    calls = generate_calls(spark.range(3000).withColumnRenamed("id", "call_id"), 7).withColumn(
        "loaded_at", F.col("call_start_ts"))
    raw = calls.select(*[c for c in ["call_id", "call_start_ts", "agent_id", "customer_id", "channel", "call_type",
                                     "call_handle_type", "agent_tenure_months", "handle_time_sec", "after_call_work_sec",
                                     "hold_time_sec", "km_time_sec", "km_search_count", "km_articles_viewed", "is_anomaly",
                                     "anomaly_reason", "loaded_at"]])
    model = IF.fit(C.with_calendar(raw), C.CALL_FEATURES, "call_id", n_trees=30, max_samples=64, seed=3)
    src = os.path.join(root, "src")
    raw.filter("call_id < 2000").coalesce(1).write.parquet(src + "/a")
    raw.filter("call_id >= 1500").coalesce(1).write.parquet(src + "/b")  # calls 1500-1999 delivered twice
    out, ck = root + "/scored", root + "/ck"
    start_scoring(spark, src + "/*", model, out, ck, None, max_files=1).awaitTermination()
    start_scoring(spark, src + "/*", model, out, ck, None, max_files=1).awaitTermination()  # restart: nothing new
    streamed = spark.read.parquet(out)
    assert streamed.count() == 3000 and streamed.select("call_id").distinct().count() == 3000
    batch = model.transform(C.with_calendar(raw)).select("call_id", F.col("anomaly_score").alias("b"))
    diff = streamed.join(batch, "call_id").filter(
        ~((F.col("anomaly_score").isNull() & F.col("b").isNull()) | (F.abs(F.col("anomaly_score") - F.col("b")) < 1e-12)))
    assert diff.count() == 0


def test_risk_history_appends_one_score_per_vehicle_per_run(spark, odd_dir):
    first = Q.fleet_risk_scores_history(spark, odd_dir).count()
    second = Q.fleet_risk_scores_history(spark, odd_dir)
    assert second.count() == 2 * first
    assert second.groupBy("vin", "scored_at").count().filter("count > 1").count() == 0
    assert W.risk_crossings(second).count() >= 0
