"""Streaming jobs over files the tests write: each change lands once, restarts add nothing,
late files are picked up, and stream results equal their batch counterparts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from opsight.operators import changelog as CL
from opsight.operators import warranty as W
from opsight.sources import schemas
from opsight.streaming import knowledge_base as KB
from opsight.streaming import telemetry as TL

T0 = dt.datetime(2024, 12, 1)


def _change(cid, key, text, action, upd):
    return (cid, key, text, action, upd, T0 + dt.timedelta(minutes=cid))


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_knowledge_base_refresh_lands_each_insert_once(spark):
    root = tempfile.mkdtemp(prefix="kb-", dir="/tmp")
    src = os.path.join(root, "src")
    first = [_change(1, 10, "Great fast delivery", "INSERT", False), _change(2, 11, "  late box  ", "INSERT", False),
             _change(3, 12, None, "INSERT", False), _change(3, 12, None, "INSERT", False)]  # a redelivered change
    second = [_change(4, 10, "Great fast delivery", "DELETE", True), _change(5, 10, "edited", "INSERT", True),
              _change(6, 11, "  late box  ", "DELETE", False), _change(7, 13, "Great fast delivery", "INSERT", False),
              _change(2, 11, "  late box  ", "INSERT", False)]  # change 2 delivered again later
    _write(spark, first, schemas.ORDER_CHANGES, src, "part1")
    _write(spark, second, schemas.ORDER_CHANGES, src, "part2")
    paths = {k: os.path.join(root, k) for k in ("kb", "log", "ck")}

    def run():
        q = KB.start_refresh(spark, src + "/*", paths["kb"], paths["log"], paths["ck"], schedule=None, max_files=1, dim=16)
        q.awaitTermination()
        return spark.read.parquet(paths["kb"])

    kb = run()
    assert sorted(r.change_id for r in kb.collect()) == [1, 2, 3, 7]
    vec = {r.change_id: r.order_vector for r in kb.collect()}
    assert vec[1] == vec[7] and vec[3] is None and len(vec[1]) == 16
    assert kb.filter("change_id = 2").first().order_text == "  late box  "
    assert spark.read.parquet(paths["log"]).filter("state = 'SUCCEEDED'").count() == 2
    assert run().count() == 4  # restart: nothing new
    _write(spark, [_change(8, 14, "new order", "INSERT", False)], schemas.ORDER_CHANGES, src, "part3")
    assert sorted(r.change_id for r in run().collect()) == [1, 2, 3, 7, 8]
    # nothing is pending after the refresh
    log = spark.read.schema(schemas.ORDER_CHANGES).parquet(src + "/*")
    assert CL.pending_inserts(log, spark.read.parquet(paths["kb"])).count() == 0


def test_risk_alerts_ignore_late_and_repeated_scores(spark):
    root = tempfile.mkdtemp(prefix="risk-", dir="/tmp")
    src = os.path.join(root, "src")
    day = lambda d: T0 + dt.timedelta(days=d)
    rows1 = [("V", day(0), 0.5, "m", day(0)), ("V", day(1), 0.85, "m", day(1)), ("W", day(0), 0.9, "m", day(0)),
             ("W", day(1), None, "m", day(1))]
    rows2 = [("V", day(2), 0.9, "m", day(2)), ("V", day(3), 0.8, "m", day(3)), ("V", day(1), 0.85, "m", day(1)),
             ("V", day(0), 0.95, "m", day(4)),  # late: older than the held score, ignored
             ("V", day(4), 0.81, "m", day(4))]
    _write(spark, rows1, schemas.RISK_SCORES, src, "part1")
    _write(spark, rows2, schemas.RISK_SCORES, src, "part2")
    stream = spark.readStream.schema(schemas.RISK_SCORES).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    q = (TL.risk_alert_stream(stream).writeStream.format("parquet").option("checkpointLocation", root + "/ck")
         .trigger(availableNow=True).start(root + "/out"))
    q.awaitTermination()
    got = sorted((r.vin, r.scored_at, r.failure_probability) for r in spark.read.parquet(root + "/out").collect())
    assert got == [("V", day(1), 0.85), ("V", day(4), 0.81), ("W", day(0), 0.9)]
    # without the late row the stream equals the batch crossings
    batch = spark.createDataFrame([r for r in rows1 + rows2 if r[4] != day(4) or r[1] == day(4)], schemas.RISK_SCORES)
    want = sorted((r.vin, r.scored_at, r.failure_probability) for r in W.risk_crossings(batch).collect())
    assert got == want


def test_bronze_landing_keeps_every_record_once(spark):
    root = tempfile.mkdtemp(prefix="bronze-", dir="/tmp")
    src = os.path.join(root, "src")
    rows = [("V1", 10.0, 1.0, 2000.0, "[]", "2024-07-01 00:00:00"), ("V1", 10.0, 1.0, 2000.0, "[]", "2024-07-01 00:00:00"),
            ("V2", 5.0, None, None, None, None)]
    _write(spark, rows[:2], schemas.TELEMETRY, src, "a")
    _write(spark, rows[2:], schemas.TELEMETRY, src, "b")
    for _ in range(2):  # second run is a restart
        TL.land_bronze(spark, src + "/*", root + "/bronze", root + "/ck", None, max_files=1).awaitTermination()
    bronze = spark.read.parquet(root + "/bronze")
    assert sorted(tuple(r)[:6] for r in bronze.drop("source_file").collect()) == sorted(rows, key=lambda r: r[0])
    assert bronze.filter(F.col("source_file").contains("/src/a/")).count() == 2


def test_streams_over_a_table_file_match_reference_sql(spark, odd_dir):
    from opsight.streaming.knowledge_base import NEW_INSERTS_SQL, new_inserts
    from opsight.streaming.telemetry import VIBRATION_ALERTS_SQL, vibration_alerts
    from tests.conftest import assert_same
    assert_same(new_inserts(spark, odd_dir), odd_dir, NEW_INSERTS_SQL)
    assert_same(vibration_alerts(spark, odd_dir), odd_dir, VIBRATION_ALERTS_SQL)
    from opsight.streaming.telemetry import RISK_CROSSING_ALERTS_SQL, risk_crossing_alerts
    assert_same(risk_crossing_alerts(spark, odd_dir), odd_dir, RISK_CROSSING_ALERTS_SQL)
