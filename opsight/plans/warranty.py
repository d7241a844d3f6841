"""Named queries of the warranty workload: silver tables, gold joins and risk views.

Silver rules: vehicles keep the row with the greatest ``row_seq`` per VIN; telemetry keeps
every reading with its time and fault codes parsed; claims keep rows with a parsed date
at or before the as-of time. Views that need a failure probability and are checked
without the trained classifier use the stand-in risk
``min(1, max(0, (2000 - fuel_rail_pressure_psi) / 1000))``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import failure_model as FM
from opsight.operators import fleet
from opsight.operators import metrics as M
from opsight.operators import warranty as W
from opsight.session import data_path
from opsight.sources import schemas
from opsight.sources.tables import append_table, read_optional, read_table, table_path, write_csv, write_table

log = logging.getLogger("opsight.warranty")


def raw_tables(spark: SparkSession, tables_dir: str):
    veh = read_table(spark, tables_dir, "vehicles")
    tel = read_table(spark, tables_dir, "telemetry")
    claims = read_optional(spark, table_path(tables_dir, "claims"), schemas.CLAIMS)
    return veh, tel, claims


def silver(spark: SparkSession, tables_dir: str, as_of: str = W.AS_OF):
    veh, tel, claims = raw_tables(spark, tables_dir)
    return W.silver_vehicles(veh), W.silver_telemetry(tel), W.silver_claims(claims, as_of)


# DuckDB forms of the silver rules, shared by the reference queries below.
_TS_RE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_SILVER_SQL = rf"""sv AS (
  SELECT vin,
    CASE WHEN regexp_matches(production_date, '^\d{{4}}-\d{{2}}-\d{{2}}( 00:00:00)?$')
         THEN TRY_CAST(substr(production_date, 1, 10) AS DATE) END AS production_date,
    upper(assembly_plant) AS assembly_plant, fuel_pump_supplier, engine_series, model_year
  FROM vehicles QUALIFY row_number() OVER (PARTITION BY vin ORDER BY row_seq DESC) = 1),
st AS (
  SELECT vin, odometer_km, vibration_x_g, fuel_rail_pressure_psi,
    CASE WHEN regexp_matches(active_dtcs, '^\[\s*(''[^'']*''(\s*,\s*''[^'']*'')*)?\s*\]$')
         THEN regexp_extract_all(active_dtcs, '''([^'']*)''', 1) END AS active_dtcs,
    CASE WHEN regexp_matches(snapshot_timestamp, '{_TS_RE}')
         THEN TRY_CAST(replace(snapshot_timestamp, 'T', ' ') AS TIMESTAMP) END AS snapshot_timestamp
  FROM telemetry),
sc AS (
  SELECT * FROM (
    SELECT claim_id, vin,
      CASE WHEN regexp_matches(claim_date, '{_TS_RE}') THEN TRY_CAST(replace(claim_date, 'T', ' ') AS TIMESTAMP) END AS claim_date,
      primary_defect, repair_cost, labor_hours FROM claims)
  WHERE claim_date IS NOT NULL AND claim_date <= TIMESTAMP '2025-01-01 00:00:00'),
frame AS (
  SELECT st.vin, st.snapshot_timestamp, st.odometer_km, st.vibration_x_g, st.fuel_rail_pressure_psi,
         sv.fuel_pump_supplier, sv.assembly_plant, sv.model_year,
         CASE WHEN st.vin IN (SELECT vin FROM sc) THEN 1 ELSE 0 END AS has_failed
  FROM st LEFT JOIN sv ON st.vin = sv.vin),
tv AS (SELECT st.*, sv.fuel_pump_supplier, sv.assembly_plant, sv.model_year, sv.engine_series FROM st JOIN sv ON st.vin = sv.vin)"""
_RISK_SQL = ("CASE WHEN fuel_rail_pressure_psi IS NOT NULL THEN "
             "least(1, greatest(0, (2000 - fuel_rail_pressure_psi) / 1000)) END")


def silver_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest row per VIN with parsed production date and upper-case plant."""
    return W.silver_vehicles(read_table(spark, tables_dir, "vehicles"))


SILVER_VEHICLES_SQL = f"WITH {_SILVER_SQL} SELECT * FROM sv"


def silver_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with parsed snapshot time and fault-code list."""
    return W.silver_telemetry(read_table(spark, tables_dir, "telemetry"))


SILVER_TELEMETRY_SQL = f"WITH {_SILVER_SQL} SELECT * FROM st"


def silver_claims(spark: SparkSession, tables_dir: str, as_of: str = W.AS_OF) -> DataFrame:
    """Typed claims dated at or before ``as_of``."""
    claims = read_optional(spark, table_path(tables_dir, "claims"), schemas.CLAIMS)
    return W.silver_claims(claims, as_of)


SILVER_CLAIMS_SQL = f"WITH {_SILVER_SQL} SELECT * FROM sc"


def telemetry_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver readings of known vehicles with their attributes."""
    veh, tel, _ = silver(spark, tables_dir)
    return W.telemetry_vehicles(tel, veh)


TELEMETRY_VEHICLES_SQL = f"""WITH {_SILVER_SQL}
SELECT vin, snapshot_timestamp, odometer_km, vibration_x_g, fuel_rail_pressure_psi, active_dtcs, fuel_pump_supplier,
       assembly_plant, model_year, engine_series FROM tv"""


def gold_vehicle_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known-vehicle reading with every later claim, flagged."""
    veh, tel, claims = silver(spark, tables_dir)
    return W.gold_vehicle_360(tel, veh, claims)


GOLD_VEHICLE_360_SQL = f"""WITH {_SILVER_SQL}
SELECT tv.vin, tv.snapshot_timestamp AS event_timestamp, tv.vibration_x_g, tv.fuel_rail_pressure_psi, tv.fuel_pump_supplier,
       tv.assembly_plant, tv.model_year, CASE WHEN sc.claim_id IS NOT NULL THEN 1 ELSE 0 END AS has_failed,
       sc.repair_cost, sc.primary_defect
FROM tv LEFT JOIN sc ON tv.vin = sc.vin AND tv.snapshot_timestamp < sc.claim_date"""


def training_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver reading with vehicle attributes if known and the ever-claimed flag."""
    veh, tel, claims = silver(spark, tables_dir)
    return W.training_frame(tel, veh, claims)


TRAINING_JOIN_SQL = f"WITH {_SILVER_SQL} SELECT * FROM frame"


def ever_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each telemetry VIN flagged by whether it has any claim."""
    _, tel, claims = silver(spark, tables_dir)
    return W.ever_failed(tel, claims)


EVER_FAILED_SQL = f"""WITH {_SILVER_SQL}
SELECT vin, CASE WHEN vin IN (SELECT vin FROM sc) THEN 1 ELSE 0 END AS has_failed FROM (SELECT DISTINCT vin FROM telemetry)"""


def claimed_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct VINs with silver claims, with their claim counts."""
    return W.claimed_vins(silver_claims(spark, tables_dir))


CLAIMED_VINS_SQL = f"WITH {_SILVER_SQL} SELECT vin, CAST(count(*) AS BIGINT) AS claims FROM sc GROUP BY vin"


def fault_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes implied by sensor thresholds per reading."""
    return W.fault_codes(silver_telemetry(spark, tables_dir))


FAULT_CODES_SQL = f"""WITH {_SILVER_SQL}
SELECT vin, snapshot_timestamp, fuel_rail_pressure_psi, vibration_x_g,
  list_filter([CASE WHEN fuel_rail_pressure_psi < 1200 THEN 'P0087' END, CASE WHEN vibration_x_g > 4.5 THEN 'P0325' END],
              lambda x: x IS NOT NULL) AS derived_dtcs FROM st"""


def has_fault(spark: SparkSession, tables_dir: str, code: str = W.LOW_PRESSURE_CODE) -> DataFrame:
    """Readings whose reported list holds ``code``."""
    return W.has_fault(silver_telemetry(spark, tables_dir), code)


HAS_FAULT_SQL = f"""WITH {_SILVER_SQL}
SELECT vin, snapshot_timestamp, fuel_rail_pressure_psi, vibration_x_g, active_dtcs FROM st
WHERE list_contains(active_dtcs, 'P0087')"""


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_join(spark, tables_dir)


def warranty_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-model features: two sensors plus one indicator per supplier."""
    frame = training_frame(spark, tables_dir)
    out = W.with_features(frame, W.supplier_levels(frame))
    return out.select("vin", "snapshot_timestamp", "features", "feature_names", "has_failed")


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The training frame split exactly 80/20 at random."""
    split = W.train_test_split(training_frame(spark, tables_dir), test_size, seed)
    return split.select("vin", "snapshot_timestamp", "has_failed", "split")


def _standin_scored(spark, tables_dir):
    return training_frame(spark, tables_dir).withColumn("failure_probability", W.standin_risk())


def high_risk_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-yet-failed vehicles whose highest stand-in risk is above 0.7."""
    return W.high_risk_vehicles(_standin_scored(spark, tables_dir))


HIGH_RISK_VEHICLES_SQL = f"""WITH {_SILVER_SQL}, r AS (SELECT vin, has_failed, {_RISK_SQL} AS p FROM frame)
SELECT vin, max(p) AS failure_probability, CAST(max(has_failed) AS INTEGER) AS has_failed FROM r GROUP BY vin
HAVING max(has_failed) = 0 AND max(p) > 0.7"""


def potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted failures times the breakdown-versus-scheduled cost gap."""
    return W.potential_savings(_standin_scored(spark, tables_dir))


POTENTIAL_SAVINGS_SQL = f"""WITH {_SILVER_SQL}
SELECT CAST(count(*) FILTER (WHERE {_RISK_SQL} > 0.7) AS BIGINT) AS predicted_failures,
       CAST(count(*) FILTER (WHERE {_RISK_SQL} > 0.7) * 1100 AS BIGINT) AS potential_savings FROM frame"""


def supplier_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vibration-on-mileage slope and correlation per supplier."""
    return W.supplier_drift(telemetry_vehicles(spark, tables_dir))


SUPPLIER_DRIFT_SQL = f"""WITH {_SILVER_SQL}, g AS (
  SELECT fuel_pump_supplier, count(*) AS n, regr_slope(vibration_x_g, odometer_km) AS slope,
         corr(vibration_x_g, odometer_km) AS r, var_pop(odometer_km) AS vx, var_pop(vibration_x_g) AS vy
  FROM tv WHERE odometer_km IS NOT NULL AND vibration_x_g IS NOT NULL GROUP BY fuel_pump_supplier)
SELECT fuel_pump_supplier, CAST(n AS BIGINT) AS readings,
  CASE WHEN n >= 2 AND vx > 0 THEN slope * 10000 END AS vibration_slope_per_10k_km,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation FROM g"""


def risk_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and Normal risk vehicles per plant and supplier (stand-in risk)."""
    tv = telemetry_vehicles(spark, tables_dir).withColumn("risk", W.standin_risk())
    return W.risk_by_location(tv)


RISK_BY_LOCATION_SQL = f"""WITH {_SILVER_SQL}, v AS (
  SELECT vin, assembly_plant, fuel_pump_supplier, max({_RISK_SQL}) AS risk FROM tv GROUP BY ALL)
SELECT assembly_plant, fuel_pump_supplier, CASE WHEN risk > 0.7 THEN 'High' ELSE 'Normal' END AS risk_level,
       CAST(count(DISTINCT vin) AS BIGINT) AS vehicles FROM v WHERE risk IS NOT NULL GROUP BY ALL"""


def risk_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring runs where a vehicle's probability moves above 0.8."""
    return W.risk_crossings(read_table(spark, tables_dir, "risk_scores"))


RISK_CROSSINGS_SQL = """WITH s AS (SELECT DISTINCT * FROM risk_scores WHERE failure_probability IS NOT NULL),
l AS (SELECT vin, scored_at, failure_probability,
        lag(failure_probability) OVER (PARTITION BY vin ORDER BY scored_at, failure_probability) AS previous_probability FROM s)
SELECT * FROM l WHERE failure_probability > 0.8 AND (previous_probability IS NULL OR previous_probability <= 0.8)"""


# ---------------------------------------------------------------- whole jobs

def silver_paths(spark: SparkSession, tables_dir: str) -> dict:
    return {t: data_path(spark, tables_dir, "warranty", "silver", t) for t in ("vehicles", "telemetry", "claims")}


def refresh_silver(spark: SparkSession, raw_vehicles: DataFrame, raw_telemetry: DataFrame, raw_claims: DataFrame,
                   paths: dict, as_of: str = W.AS_OF) -> DataFrame:
    """Write the three silver tables (replacing old versions) and report rows in and out."""
    outputs = {"vehicles": W.silver_vehicles(raw_vehicles), "telemetry": W.silver_telemetry(raw_telemetry),
               "claims": W.silver_claims(raw_claims, as_of)}
    counts = []
    for name, raw in (("vehicles", raw_vehicles), ("telemetry", raw_telemetry), ("claims", raw_claims)):
        write_table(outputs[name], paths[name])
        counts.append((name, raw.count(), spark.read.parquet(paths[name]).count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def warranty_silver_refresh(spark: SparkSession, tables_dir: str, as_of: str = W.AS_OF) -> DataFrame:
    """Cleanse raw vehicles, telemetry and claims into stored silver tables; rows in and out."""
    veh, tel, claims = raw_tables(spark, tables_dir)
    return refresh_silver(spark, veh, tel, claims, silver_paths(spark, tables_dir), as_of)


WARRANTY_SILVER_REFRESH_SQL = f"""WITH {_SILVER_SQL}
SELECT 'vehicles' AS table_name, CAST((SELECT count(*) FROM vehicles) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM sv) AS BIGINT) AS rows_out
UNION ALL SELECT 'telemetry', CAST((SELECT count(*) FROM telemetry) AS BIGINT), CAST((SELECT count(*) FROM st) AS BIGINT)
UNION ALL SELECT 'claims', CAST((SELECT count(*) FROM claims) AS BIGINT), CAST((SELECT count(*) FROM sc) AS BIGINT)"""


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings with model features, the ever-claimed flag and their split, stored once."""
    frame = training_frame(spark, tables_dir)
    split = W.train_test_split(frame, 0.2, 42)
    path = data_path(spark, tables_dir, "warranty", "split_frame")
    write_table(W.with_features(split, W.supplier_levels(frame)), path)
    return spark.read.parquet(path)


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the 100-tree failure classifier on the 80% split and predict the 20% hold-out."""
    data = model_frame(spark, tables_dir)
    train = FM.complete_rows(data.filter(F.col("split") == "train"))
    model = FM.train(train)
    model.write().overwrite().save(data_path(spark, tables_dir, "warranty", "rf_model"))
    test = FM.complete_rows(data.filter(F.col("split") == "test"))
    scored = FM.score(model, test, "probability")
    return scored.select("vin", "snapshot_timestamp", "has_failed",
                         F.when(F.col("probability") >= 0.5, 1).otherwise(0).alias("predicted"), "probability")


def warranty_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 80%, report on the hold-out, score every reading, store predictions."""
    data = model_frame(spark, tables_dir)
    model = FM.train(FM.complete_rows(data.filter(F.col("split") == "train")))
    model.write().overwrite().save(data_path(spark, tables_dir, "warranty", "rf_model"))
    test = FM.score(model, FM.complete_rows(data.filter(F.col("split") == "test")), "failure_probability")
    report = M.classification_report(test.withColumn("pred", (F.col("failure_probability") >= 0.5).cast("int")), "has_failed", "pred")
    write_table(report, data_path(spark, tables_dir, "warranty", "holdout_report"))
    scored = FM.score(model, data, "failure_probability").select("vin", "snapshot_timestamp", "failure_probability", "has_failed")
    path = data_path(spark, tables_dir, "warranty", "prediction_results")
    write_table(scored, path)
    stored = spark.read.parquet(path)
    high = stored.filter((F.col("failure_probability") > W.HIGH_RISK) & (F.col("has_failed") == 0)).count()
    log.info("hold-out report: %s; high-risk readings: %d",
             [r.asDict() for r in spark.read.parquet(data_path(spark, tables_dir, "warranty", "holdout_report")).collect()], high)
    return stored


def inject_defects(spark: SparkSession, tables_dir: str, seed: int = 42, as_of: str = "2025-01-01 00:00:00",
                   weak_supplier: str = "Gamma_Tech", share: float = 0.30) -> DataFrame:
    """One synthetic reading per silver vehicle, with planted defects for the weak supplier."""
    return fleet.inject_defects(silver_vehicles(spark, tables_dir), seed, as_of, weak_supplier, share)


def derive_claims(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic claims from 80% of the low-fuel-pressure silver readings."""
    return fleet.derive_claims(silver_telemetry(spark, tables_dir), seed)


def generate_fleet_dataset(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Generate vehicles (one per landed VIN), readings and claims, and write them as raw CSV."""
    vehicles = fleet.generate_vehicles(read_table(spark, tables_dir, "vehicles"), seed)
    root = data_path(spark, tables_dir, "fleet", "raw")
    write_csv(vehicles, f"{root}/vehicles")
    readings = fleet.inject_defects(spark.read.option("header", True).schema(
        "vin string, production_date date, assembly_plant string, fuel_pump_supplier string, engine_series string, model_year int")
        .csv(f"{root}/vehicles"), seed)
    write_csv(readings, f"{root}/telemetry")
    stored = spark.read.option("header", True).schema(
        "vin string, odometer_km double, vibration_x_g double, fuel_rail_pressure_psi double, active_dtcs string, "
        "snapshot_timestamp timestamp_ntz").csv(f"{root}/telemetry").withColumn(
        "active_dtcs", F.from_json("active_dtcs", "array<string>"))
    write_csv(fleet.derive_claims(stored, seed), f"{root}/claims")
    counts = [(t, spark.read.option("header", True).csv(f"{root}/{t}").count(), f"{root}/{t}")
              for t in ("vehicles", "telemetry", "claims")]
    return spark.createDataFrame(counts, "table_name string, rows bigint, path string")


def fleet_risk_scores_history(spark: SparkSession, tables_dir: str, model_version: str = "rf-100") -> DataFrame:
    """Append this run's per-vehicle failure probability to the risk-score history and return it.

    Each run scores every reading with the random forest, keeps the highest probability per
    vehicle and stamps it with the run time, in the layout of the risk-score table, so the
    crossing detector can follow model output run after run.
    """
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scored = warranty_failure_model(spark, tables_dir)
    per_vin = scored.filter(F.col("failure_probability").isNotNull()).groupBy("vin").agg(
        F.max("failure_probability").alias("failure_probability"))
    stamp = F.lit(run_time).cast("timestamp_ntz")
    rows = per_vin.select("vin", stamp.alias("scored_at"), "failure_probability",
                          F.lit(model_version).alias("model_version"), stamp.alias("written_at"))
    path = data_path(spark, tables_dir, "warranty", "risk_score_history")
    append_table(rows, path)
    return spark.read.schema(schemas.RISK_SCORES).parquet(path)
