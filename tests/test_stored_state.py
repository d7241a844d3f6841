"""Stored orders and scored calls: batches give what the whole input gives, also after failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from opsight.operators import changelog as CL
from opsight.plans.call_model import scored_call_view
from opsight.sources import schemas
from opsight.sources.versioned import VersionedTable
from opsight.streaming import calls as SC
from opsight.streaming.orders import start_order_merge

T0 = dt.datetime(2024, 12, 1)


def changes(*rows):
    return [(i, key, text, "INSERT" if text is not None else "DELETE", update, T0 + dt.timedelta(minutes=i))
            for i, key, text, update in rows]


BATCHES = [changes((1, 10, "a", False), (2, 11, "b", False), (3, 12, "c", False), (3, 12, "c", False)),
           changes((4, 10, None, True), (5, 10, "A", True), (6, 11, None, False)),
           changes((2, 11, "b", False), (7, 13, "late", False))]  # change 2 comes again after its order was deleted


def test_batches_of_changes_give_the_state_of_the_whole_log(spark, tmp_path):
    orders = VersionedTable(spark, str(tmp_path / "orders"), CL.STATE_SCHEMA, "o_orderkey", buckets=8)
    source = str(tmp_path / "log")
    for number, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, schemas.ORDER_CHANGES).coalesce(1).write.parquet(f"{source}/{number}")
        query = start_order_merge(spark, source + "/*", orders, str(tmp_path / "ck"))
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == len(batch)  # earlier files aren't read again
    whole = CL.merge_changes(spark.createDataFrame(sum(BATCHES, []), schemas.ORDER_CHANGES))
    assert sorted(map(tuple, orders.read().collect())) == sorted(map(tuple, whole.collect()))
    assert {r["o_orderkey"]: r["o_comment"] for r in CL.live_orders(orders.read()).collect()} == {10: "A", 12: "c", 13: "late"}


def test_a_merge_rewrites_touched_buckets_only_and_fails_as_a_whole(spark, tmp_path):
    orders = VersionedTable(spark, str(tmp_path), CL.STATE_SCHEMA, "o_orderkey", buckets=16)
    assert orders.read().count() == 0
    many = spark.createDataFrame(changes(*[(i, i, "x", False) for i in range(1, 200)]), schemas.ORDER_CHANGES)
    assert len(orders.merge(many, CL.merge_changes)) == 16
    before = orders.published()
    assert orders.merge(many.limit(0), CL.merge_changes) == [] and orders.published() == before
    one = spark.createDataFrame(changes((900, 5, "y", True)), schemas.ORDER_CHANGES)
    with pytest.raises(Exception, match="broken"):
        orders.merge(one, lambda new, old: CL.merge_changes(new, old).withColumn("o_comment", F.raise_error(F.lit("broken"))))
    assert orders.published() == before and orders.read().count() == 199
    touched = orders.merge(one, CL.merge_changes)
    after = orders.published()
    assert len(touched) == 1 and [b for b in before["folders"] if before["folders"][b] != after["folders"][b]] == [str(touched[0])]
    assert orders.read().count() == 199 and orders.read().where("o_comment = 'y'").count() == 1


def test_calls_and_their_explanations_can_be_stored_as_one_table(spark, odd_dir, tmp_path):
    for run in range(2):  # the second run is a restart with nothing new
        SC.score_and_explain_calls(spark, odd_dir).write.parquet(str(tmp_path / str(run)))
    rows = spark.read.parquet(str(tmp_path / "1"))
    assert rows.dtypes == [("call_id", "bigint"), ("pred_is_anomaly", "int"), ("anomaly_score", "double"),
                           ("explanation_ts", "timestamp_ntz"), ("model_name", "string"), ("anomaly_explanation", "string")]
    calls = spark.read.parquet(f"{odd_dir}/calls.parquet").select("call_id").distinct().count()
    assert rows.count() == rows.select("call_id").distinct().count() == calls == spark.read.parquet(str(tmp_path / "0")).count()
    assert rows.where("(pred_is_anomaly = 1) <> (anomaly_explanation is not null)").count() == 0


def test_call_view_holds_every_late_call_once(spark, odd_dir):
    view = scored_call_view(spark, odd_dir)
    late = spark.read.parquet(f"{odd_dir}/calls.parquet").where("call_start_ts >= '2024-11-01' or call_start_ts is null")
    assert view.count() == late.select("call_id").distinct().count() == spark.table("scored_calls").select("call_id").distinct().count()
    assert len(view.columns) == 25 and view.where("(anomaly_score > 0) <> (pred_is_anomaly = 1)").count() == 0
