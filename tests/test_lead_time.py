"""The next claim after each reading, outcomes that are still open, and what the model may know."""

import datetime as dt

from pyspark.sql import functions as F

from opsight.operators import warranty as W
from opsight.operators.asof import with_next_event
from opsight.plans import lead_time as L
from opsight.plans.warranty import silver
from tests.conftest import assert_same


def day(n, seconds=0):
    return dt.datetime(2024, 7, 1) + dt.timedelta(days=n, seconds=seconds)


def test_next_event_is_strictly_later_in_any_range(spark):
    rows = [("a", day(0), 1), ("a", day(0), 1), ("a", day(10), 2), ("a", day(10, 1), 3), ("a", day(95), 4), ("a", None, 5),
            (None, day(0), 6), ("b", day(0), 7), ("a", day(94, 86399), 8)]
    events = [("a", day(10)), ("a", day(10)), ("a", day(95)), ("a", None), (None, day(50)), ("c", day(1))]
    found = with_next_event(spark.createDataFrame(rows, "k string, t timestamp_ntz, n int"),
                            spark.createDataFrame(events, "k string, e timestamp_ntz"), "k", "t", "e").collect()
    expected = {1: day(10), 2: day(95), 3: day(95), 4: None, 5: None, 6: None, 7: None, 8: day(95)}
    assert sorted((r["n"], r["e"]) for r in found if r["n"] == 1) == [(1, day(10))] * 2
    assert len(found) == len(rows) and {r["n"]: r["e"] for r in found} == expected


def test_labels_match_reference_sql(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        _, readings, claims = silver(spark, tables)
        labelled = L.label_lead_time(readings, claims).select("vin", "snapshot_timestamp", "next_claim_date", "claim_in_14d", "split")
        assert_same(labelled, tables, L.LEAD_TIME_LABELS_SQL)


def test_later_claims_change_no_probability(spark, small_dir, tmp_path):
    vehicles, readings, claims = silver(spark, small_dir)
    cutoff = F.lit(L.CUTOFF).cast("timestamp_ntz")

    def scores(known_claims, name):
        frame = L.label_lead_time(readings.drop("active_dtcs"), known_claims).join(
            vehicles.select("vin", "fuel_pump_supplier"), "vin", "left")
        W.with_features(frame, W.supplier_levels(vehicles)).write.parquet(str(tmp_path / name / "frame"))
        out = L.fit_lead_time_model(spark.read.parquet(str(tmp_path / name / "frame")), str(tmp_path / name), n_trees=5)
        return sorted((tuple(r) for r in out.select("vin", "snapshot_timestamp", "failure_probability").collect()), key=repr)

    # claims made up for the test: many vehicles fail early, so that there is something to learn
    early = readings.where("fuel_rail_pressure_psi < 2000 and snapshot_timestamp < '2024-10-01'").select(
        F.lit("made up").alias("claim_id"), "vin", (F.col("snapshot_timestamp") + F.expr("INTERVAL 3 DAYS")).alias("claim_date"))
    claims = claims.select("claim_id", "vin", "claim_date").unionByName(early)
    all_claims, known = scores(claims, "all"), scores(claims.where(F.col("claim_date") <= cutoff), "known")
    assert all_claims == known and len({r[2] for r in known}) > 2
    assert all(p is None or 0 <= p <= 1 for *_, p in known)
    assert {r[2] for r in scores(claims.limit(0), "none")} == {0.0, None}
