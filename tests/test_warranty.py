"""Warranty queries against their DuckDB reference SQL, plus the laws of the random split."""

import pytest
from pyspark.sql import functions as F

from opsight.operators import warranty as W
from opsight.plans import warranty as Q
from tests.conftest import assert_same

CASES = [
    (Q.silver_vehicles, Q.SILVER_VEHICLES_SQL),
    (Q.silver_telemetry, Q.SILVER_TELEMETRY_SQL),
    (Q.silver_claims, Q.SILVER_CLAIMS_SQL),
    (Q.telemetry_vehicles, Q.TELEMETRY_VEHICLES_SQL),
    (Q.gold_vehicle_360, Q.GOLD_VEHICLE_360_SQL),
    (Q.training_join, Q.TRAINING_JOIN_SQL),
    (Q.ever_failed, Q.EVER_FAILED_SQL),
    (Q.claimed_vins, Q.CLAIMED_VINS_SQL),
    (Q.fault_codes, Q.FAULT_CODES_SQL),
    (Q.has_fault, Q.HAS_FAULT_SQL),
    (Q.high_risk_vehicles, Q.HIGH_RISK_VEHICLES_SQL),
    (Q.potential_savings, Q.POTENTIAL_SAVINGS_SQL),
    (Q.supplier_drift, Q.SUPPLIER_DRIFT_SQL),
    (Q.risk_by_location, Q.RISK_BY_LOCATION_SQL),
    (Q.risk_crossings, Q.RISK_CROSSINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_split_is_exact_and_keeps_rows(spark, odd_dir):
    frame = Q.training_frame(spark, odd_dir)
    split = W.train_test_split(frame, 0.2, 42)
    n = frame.count()
    import math
    assert split.filter(F.col("split") == "test").count() == math.ceil(0.2 * n)
    cols = ["vin", "snapshot_timestamp", "has_failed"]
    assert sorted(map(tuple, frame.select(cols).collect()), key=repr) == sorted(map(tuple, split.select(cols).collect()), key=repr)


def test_split_ignores_partitioning(spark, odd_dir):
    frame = Q.training_frame(spark, odd_dir)
    a = W.train_test_split(frame.repartition(3), 0.2, 42).filter("split = 'test'")
    b = W.train_test_split(frame.repartition(7), 0.2, 42).filter("split = 'test'")
    rows = lambda d: sorted(map(tuple, d.select(*frame.columns).collect()), key=repr)
    assert rows(a) == rows(b)


def test_edge_cases(spark):
    # risk views: (0.7, not failed), (0.71, not failed), (0.9, failed)
    rows = [("A", 1300.0, 0), ("B", 1290.0, 0), ("C", 1100.0, 1)]
    df = spark.createDataFrame(rows, "vin string, fuel_rail_pressure_psi double, has_failed int")
    scored = df.withColumn("failure_probability", W.standin_risk())
    assert [r.vin for r in W.high_risk_vehicles(scored).collect()] == ["B"]
    assert W.potential_savings(scored).first().asDict() == {"predicted_failures": 2, "potential_savings": 2200}
    # crossings: 0.5, 0.85, 0.9, 0.8, 0.81 alert at the second and fifth
    import datetime as dt
    probs = [0.5, 0.85, 0.9, 0.8, 0.81]
    sc = spark.createDataFrame([("V", dt.datetime(2024, 12, i + 1), p, "m", dt.datetime(2024, 12, i + 1)) for i, p in enumerate(probs)],
                               "vin string, scored_at timestamp_ntz, failure_probability double, model_version string, written_at timestamp_ntz")
    assert [r.failure_probability for r in W.risk_crossings(sc).orderBy("scored_at").collect()] == [0.85, 0.81]
    # fault codes at the thresholds
    tel = spark.createDataFrame([(1200.0, 4.5), (1199.0, 4.6)], "fuel_rail_pressure_psi double, vibration_x_g double")
    tel = tel.withColumns({"vin": F.lit("V"), "snapshot_timestamp": F.lit(None).cast("timestamp_ntz")})
    assert [r.derived_dtcs for r in W.fault_codes(tel).collect()] == [[], ["P0087", "P0325"]]


def test_risk_without_pressure_is_null_and_left_off_the_map(spark):
    rows = [("A", "P1", "S1", None), ("B", "P1", "S1", 1100.0), ("C", "P1", "S1", 1900.0)]
    df = spark.createDataFrame(rows, "vin string, assembly_plant string, fuel_pump_supplier string, fuel_rail_pressure_psi double")
    scored = df.withColumn("risk", W.standin_risk())
    assert [r.risk for r in scored.orderBy("vin").collect()][0] is None
    out = sorted(tuple(r) for r in W.risk_by_location(scored).collect())
    assert out == [("P1", "S1", "High", 1), ("P1", "S1", "Normal", 1)]


def test_crossings_across_time_ranges_match_a_single_window(spark):
    import datetime as dt
    import random
    from pyspark.sql import Window
    rnd = random.Random(5)
    rows = []
    for v in range(20):
        t = dt.datetime(2024, 12, 1)
        for _ in range(rnd.randint(1, 40)):
            t += dt.timedelta(hours=rnd.choice([0, 1, 7, 30]))
            p = rnd.choice([0.2, 0.79, 0.8, 0.81, 0.95, None])
            rows.append((f"V{v}", t, p, "m", t))
    df = spark.createDataFrame(rows + rows[:15], "vin string, scored_at timestamp_ntz, failure_probability double, model_version string, written_at timestamp_ntz")
    got = sorted(tuple(r) for r in W.risk_crossings(df, range_seconds=6 * 3600).collect())
    s = df.dropDuplicates().filter("failure_probability is not null")
    s = s.withColumn("prev", F.lag("failure_probability").over(Window.partitionBy("vin").orderBy("scored_at", "failure_probability")))
    want = sorted(tuple(r) for r in s.filter("failure_probability > 0.8 and (prev is null or prev <= 0.8)").select(
        "vin", "scored_at", "failure_probability", "prev").collect())
    assert got == want and len(want) > 5


def test_silver_and_join_edge_cases(spark):
    from opsight.sources import schemas
    veh = spark.createDataFrame([("V1", "2023-01-05", "DTP", "S_a", "E1", 2024, 1),
                                 ("V1", "2023-01-05 00:00:00", "dtp", "S_a", "E1", 2024, 2),
                                 ("V2", "2023-13-01", "KCAP", None, "E2", 2023, 3)], schemas.VEHICLES)
    sv = {r.vin: r for r in W.silver_vehicles(veh).collect()}
    assert len(sv) == 2 and sv["V1"].assembly_plant == "DTP" and str(sv["V1"].production_date) == "2023-01-05"
    assert sv["V2"].production_date is None
    claims = spark.createDataFrame([("c1", "V1", "2025-01-01 00:00:00", "d", 1.0, 1.0), ("c2", "V1", "2025-01-01 00:00:01", "d", 1.0, 1.0),
                                    ("c3", "V1", None, "d", 1.0, 1.0), ("c4", "V1", "2024-10-01 08:00:00", "d", 2.0, 1.0),
                                    ("c5", "V1", "2024-10-02 08:00:00", "d", 3.0, 1.0), ("c6", "V2", "2024-09-01 08:00:00", "d", 4.0, 1.0)],
                                   schemas.CLAIMS)
    sc = W.silver_claims(claims)
    assert sorted(r.claim_id for r in sc.collect()) == ["c1", "c4", "c5", "c6"]
    tel = spark.createDataFrame([("V1", 1.0, 1.0, 1.0, "[]", "2024-10-01 08:00:00"),   # same time as claim c4
                                 ("V2", 1.0, 1.0, 1.0, "[]", "2024-09-01T08:00:00"),   # same time as claim c6
                                 ("V9", 1.0, 1.0, 1.0, "[]", "2024-09-01 08:00:00")],  # unknown vehicle
                                schemas.TELEMETRY)
    st = W.silver_telemetry(tel)
    silver_veh = W.silver_vehicles(veh)
    gold = W.gold_vehicle_360(st, silver_veh, sc).collect()
    v1 = sorted((r.has_failed, r.repair_cost) for r in gold if r.vin == "V1")
    assert v1 == [(1, 1.0), (1, 3.0)]  # c5 and c1 are strictly later; c4 at the same time is not
    assert [(r.has_failed, r.repair_cost) for r in gold if r.vin == "V2"] == [(0, None)]
    assert {r.vin for r in gold} == {"V1", "V2"}
    frame = {r.vin: r for r in W.training_frame(st, silver_veh, sc).collect()}
    assert frame["V2"].has_failed == 1 and frame["V9"].has_failed == 0 and frame["V9"].fuel_pump_supplier is None
    assert sorted((r.vin, r.has_failed) for r in W.ever_failed(st, sc).collect()) == [("V1", 1), ("V2", 1), ("V9", 0)]
