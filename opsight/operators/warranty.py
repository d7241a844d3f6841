"""Operators of the vehicle warranty workload: silver cleansing, joins and risk views.

Raw tables land as text; the silver layer parses times, dates and fault-code lists, keeps
the latest row per vehicle and drops claims dated after the run's as-of time. The joins
on ``vin`` are left to Spark's planner: adaptive execution broadcasts the claims or the
vehicle dimension at run time when they are small and falls back to a shuffled join when
they are not.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.parsing import parse_code_list, parse_date_text, parse_timestamp_text
from opsight.operators.sampling import number_copies, select_smallest
from opsight.session import cut_lineage

AS_OF = "2025-01-01 00:00:00"
LOW_PRESSURE_CODE = "P0087"   # fuel rail pressure below threshold
CRANK_SENSOR_CODE = "P0325"   # knock / crank sensor, raised by high vibration
PRESSURE_LIMIT_PSI = 1200.0
VIBRATION_LIMIT_G = 4.5
HIGH_RISK = 0.7
BREAKDOWN_COST, SCHEDULED_COST = 1500, 400


def silver_vehicles(raw: DataFrame) -> DataFrame:
    """One row per VIN, the one with the greatest row_seq; date parsed, plant upper-cased.

    ``max_by`` is a partial aggregate, so a VIN with many corrections costs no more than
    its share of the map-side work.
    """
    cols = ["production_date", "assembly_plant", "fuel_pump_supplier", "engine_series", "model_year"]
    latest = raw.groupBy("vin").agg(F.max_by(F.struct(*cols), "row_seq").alias("v"))
    return latest.select(
        "vin",
        parse_date_text(F.col("v.production_date")).alias("production_date"),
        F.upper(F.col("v.assembly_plant")).alias("assembly_plant"),
        F.col("v.fuel_pump_supplier").alias("fuel_pump_supplier"),
        F.col("v.engine_series").alias("engine_series"),
        F.col("v.model_year").alias("model_year"),
    )


def silver_telemetry(raw: DataFrame) -> DataFrame:
    """Every reading, typed: snapshot time parsed, fault-code list restored."""
    return raw.select(
        "vin", F.col("odometer_km").cast("double").alias("odometer_km"),
        F.col("vibration_x_g").cast("double").alias("vibration_x_g"),
        F.col("fuel_rail_pressure_psi").cast("double").alias("fuel_rail_pressure_psi"),
        parse_code_list("active_dtcs").alias("active_dtcs"),
        parse_timestamp_text("snapshot_timestamp").alias("snapshot_timestamp"),
    )


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def silver_claims(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Claims with a parsed date at or before ``as_of``; repeats kept."""
    typed = raw.select(
        "claim_id", "vin", parse_timestamp_text("claim_date").alias("claim_date"), "primary_defect",
        F.col("repair_cost").cast("double").alias("repair_cost"), F.col("labor_hours").cast("double").alias("labor_hours"))
    return typed.filter(F.col("claim_date").isNotNull() & (F.col("claim_date") <= _as_of(as_of)))


def telemetry_vehicles(tel: DataFrame, veh: DataFrame) -> DataFrame:
    """Silver readings of known vehicles with the vehicle's attributes."""
    joined = tel.join(veh, "vin", "inner")
    return joined.select("vin", "snapshot_timestamp", "odometer_km", "vibration_x_g", "fuel_rail_pressure_psi",
                         "active_dtcs", "fuel_pump_supplier", "assembly_plant", "model_year", "engine_series")


def gold_vehicle_360(tel: DataFrame, veh: DataFrame, claims: DataFrame) -> DataFrame:
    """Each known-vehicle reading with every claim filed strictly after it (or one empty row)."""
    tv = telemetry_vehicles(tel, veh)
    c = claims.select(F.col("vin").alias("c_vin"), "claim_date", "repair_cost", "primary_defect", "claim_id")
    cond = (tv["vin"] == c["c_vin"]) & (tv["snapshot_timestamp"] < c["claim_date"])
    out = tv.join(c, cond, "left")
    return out.select(
        "vin", F.col("snapshot_timestamp").alias("event_timestamp"), "vibration_x_g", "fuel_rail_pressure_psi",
        "fuel_pump_supplier", "assembly_plant", "model_year",
        F.when(F.col("claim_id").isNotNull(), 1).otherwise(0).alias("has_failed"), "repair_cost", "primary_defect")


def claimed_vins(claims: DataFrame) -> DataFrame:
    """Distinct VINs with at least one claim and their claim-row counts."""
    return claims.groupBy("vin").agg(F.count(F.lit(1)).alias("claims"))


def _failed_flag(df: DataFrame, claims: DataFrame) -> DataFrame:
    failed = claims.select("vin").distinct().withColumn("__failed", F.lit(1))
    return df.join(failed, "vin", "left").withColumn("has_failed", F.coalesce(F.col("__failed"), F.lit(0))).drop("__failed")


def ever_failed(tel: DataFrame, claims: DataFrame) -> DataFrame:
    """Each distinct telemetry VIN with 1 if it has any claim at any time, else 0."""
    return _failed_flag(tel.select("vin").distinct(), claims).select("vin", "has_failed")


TRAINING_COLUMNS = ["vin", "snapshot_timestamp", "odometer_km", "vibration_x_g", "fuel_rail_pressure_psi",
                    "fuel_pump_supplier", "assembly_plant", "model_year", "has_failed"]


def training_frame(tel: DataFrame, veh: DataFrame, claims: DataFrame) -> DataFrame:
    """Every silver reading, vehicle attributes where known, and the ever-claimed flag."""
    attrs = veh.select("vin", "fuel_pump_supplier", "assembly_plant", "model_year")
    frame = tel.join(attrs, "vin", "left")
    return _failed_flag(frame, claims).select(*TRAINING_COLUMNS)


def fault_codes(tel: DataFrame) -> DataFrame:
    """Codes implied by the sensors: low pressure first, then high vibration."""
    codes = F.array_compact(F.array(
        F.when(F.col("fuel_rail_pressure_psi") < PRESSURE_LIMIT_PSI, F.lit(LOW_PRESSURE_CODE)),
        F.when(F.col("vibration_x_g") > VIBRATION_LIMIT_G, F.lit(CRANK_SENSOR_CODE))))
    return tel.select("vin", "snapshot_timestamp", "fuel_rail_pressure_psi", "vibration_x_g", codes.alias("derived_dtcs"))


def has_fault(tel: DataFrame, code: str = LOW_PRESSURE_CODE) -> DataFrame:
    """Readings whose reported code list holds ``code`` exactly."""
    return tel.filter(F.array_contains("active_dtcs", code)).select(
        "vin", "snapshot_timestamp", "fuel_rail_pressure_psi", "vibration_x_g", "active_dtcs")


def supplier_levels(frame: DataFrame) -> list[str]:
    """Distinct non-null suppliers in code-point order (a small categorical dimension)."""
    rows = frame.select("fuel_pump_supplier").where(F.col("fuel_pump_supplier").isNotNull()).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: [ord(ch) for ch in s])


def with_features(frame: DataFrame, suppliers: list[str]) -> DataFrame:
    """features = [vibration, pressure, one 0/1 indicator per supplier]; names alongside."""
    indicators = [F.when(F.col("fuel_pump_supplier") == s, F.lit(1.0)).otherwise(F.lit(0.0)) for s in suppliers]
    names = ["vibration_x_g", "fuel_rail_pressure_psi"] + [f"supplier_{s}" for s in suppliers]
    return frame.withColumns({
        "features": F.array(F.col("vibration_x_g").cast("double"), F.col("fuel_rail_pressure_psi").cast("double"), *indicators),
        "feature_names": F.array(*[F.lit(n) for n in names]),
    })


def row_key(df: DataFrame, columns: list[str], out: str = "__row_key") -> DataFrame:
    """A text key unique per row: the row's values plus an index among identical copies."""
    numbered = number_copies(df.select(*columns))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("␀")) for c in columns] + [F.col("copy_index").cast("string")]
    return numbered.withColumn(out, F.concat_ws("|", *parts)).drop("copy_index")


def train_test_split(frame: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Label exactly ceil(test_size x rows) rows 'test', chosen uniformly at random; the rest 'train'.

    The keyed frame is written once to the shared checkpoint folder: the count, the draw
    histogram and the final labelling all read it instead of recomputing its lineage.
    """
    keyed = cut_lineage(row_key(frame, frame.columns))
    n = keyed.count()
    k = math.ceil(Fraction(str(test_size)) * n)
    flagged = select_smallest(keyed, k, "__row_key", "train_test_split", seed, flag="__test", rows=n)
    return flagged.withColumn("split", F.when(F.col("__test"), "test").otherwise("train")).drop("__test", "__row_key")


def standin_risk() -> Column:
    """Fixed risk from pressure, used to check the risk views without a model; null without pressure."""
    p = F.col("fuel_rail_pressure_psi")
    # least() and greatest() skip nulls, so a null pressure is handled before them
    return F.when(p.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.lit(2000.0) - p) / F.lit(1000.0))))


def high_risk_vehicles(scored: DataFrame, prob_col: str = "failure_probability", limit: float = HIGH_RISK) -> DataFrame:
    """Vehicles not yet failed whose highest reading risk exceeds ``limit``."""
    per_vin = scored.groupBy("vin").agg(F.max(prob_col).alias("failure_probability"), F.max("has_failed").alias("has_failed"))
    return per_vin.filter((F.col("has_failed") == 0) & (F.col("failure_probability") > limit)).select(
        "vin", "failure_probability", F.col("has_failed").cast("int"))


def potential_savings(scored: DataFrame, prob_col: str = "failure_probability", limit: float = HIGH_RISK) -> DataFrame:
    """Readings predicted to fail times the gap between breakdown and scheduled repair cost."""
    n = F.count_if(F.col(prob_col) > limit).cast("bigint")
    return scored.agg(n.alias("predicted_failures"), (n * F.lit(BREAKDOWN_COST - SCHEDULED_COST)).cast("bigint").alias("potential_savings"))


def supplier_drift(tv: DataFrame) -> DataFrame:
    """Least-squares slope (per 10,000 km) and correlation of vibration on mileage per supplier."""
    x, y = F.col("odometer_km"), F.col("vibration_x_g")
    rows = tv.filter(x.isNotNull() & y.isNotNull())
    agg = rows.groupBy("fuel_pump_supplier").agg(
        F.count(F.lit(1)).alias("readings"), F.regr_slope(y, x).alias("slope"), F.corr(y, x).alias("r"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    ok = (F.col("readings") >= 2) & (F.col("vx") > 0)
    return agg.select(
        "fuel_pump_supplier", "readings",
        F.when(ok, F.col("slope") * 10000.0).alias("vibration_slope_per_10k_km"),
        F.when(ok & (F.col("vy") > 0), F.col("r")).alias("correlation"))


def risk_by_location(tv_scored: DataFrame, prob_col: str = "risk") -> DataFrame:
    """Vehicles per (plant, supplier, risk level) from each vehicle's highest reading risk."""
    per_vin = tv_scored.filter(F.col(prob_col).isNotNull()).groupBy("vin", "assembly_plant", "fuel_pump_supplier").agg(
        F.max(prob_col).alias("risk"))
    level = F.when(F.col("risk") > HIGH_RISK, "High").otherwise("Normal")
    return per_vin.groupBy("assembly_plant", "fuel_pump_supplier", level.alias("risk_level")).agg(
        F.countDistinct("vin").alias("vehicles"))


def risk_crossings(scores: DataFrame, limit: float = 0.8, range_seconds: int = 86400) -> DataFrame:
    """Scoring runs where a vehicle's probability moves above ``limit`` (a first score above counts).

    The previous score of a row is found without ordering a vehicle's whole history in one
    task: scores are cut into (vin, time range) groups, ordered within each group, and the
    first row of a group takes the last score of the vehicle's nearest earlier range, which
    comes from a one-row-per-range summary. A vehicle with a very long history is thus
    spread over as many tasks as it has ranges.
    """
    s = scores.select("vin", "scored_at", "failure_probability").filter(
        F.col("failure_probability").isNotNull()).distinct()
    s = s.withColumn("__r", F.floor(F.unix_seconds(F.col("scored_at").cast("timestamp")) / F.lit(range_seconds)))
    order = [F.col("scored_at"), F.col("failure_probability")]
    w = Window.partitionBy("vin", "__r").orderBy(*order)
    s = s.withColumns({"__prev": F.lag("failure_probability").over(w), "__first": F.row_number().over(w) == 1})
    last = s.groupBy("vin", "__r").agg(
        F.max_by("failure_probability", F.struct(*order)).alias("__last"))
    carried = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy("vin").orderBy("__r"))).select(
        "vin", "__r", "__carry")
    s = s.join(carried, ["vin", "__r"], "left").withColumn(
        "previous_probability", F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev")))
    p, prev = F.col("failure_probability"), F.col("previous_probability")
    return s.filter((p > limit) & (prev.isNull() | (prev <= limit))).select(
        "vin", "scored_at", "failure_probability", "previous_probability")
