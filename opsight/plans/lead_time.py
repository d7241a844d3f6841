"""Early warning: which readings precede a warranty claim within two weeks.

A reading's outcome is open until its two weeks have passed. The model learns only from readings
whose outcome was known at the cut-off, and is judged on those after it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import failure_model as FM
from opsight.operators import metrics as M
from opsight.operators import warranty as W
from opsight.operators.asof import with_next_event
from opsight.plans.warranty import silver
from opsight.session import data_path
from opsight.sources.tables import write_table

CUTOFF = "2024-11-01 00:00:00"
LEAD_DAYS = 14

log = logging.getLogger("opsight.lead_time")


def label_lead_time(readings: DataFrame, claims: DataFrame, cutoff: str = CUTOFF, as_of: str = W.AS_OF,
                    days: int = LEAD_DAYS) -> DataFrame:
    """Readings with the next claim of their vehicle, whether it comes within ``days``, and their split.

    The label is null while the outcome is open at ``as_of``. 'train' readings had their outcome by
    the cut-off, 'test' ones were taken after it; what lies between is in neither.
    """
    taken, day = F.col("snapshot_timestamp"), F.expr(f"INTERVAL {int(days)} DAYS")
    limit, end = F.lit(cutoff).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    timed = with_next_event(readings.where(taken.isNotNull()), claims.select("vin", F.col("claim_date").alias("next_claim_date")),
                            "vin", "snapshot_timestamp", "next_claim_date")
    soon = F.coalesce(F.col("next_claim_date") <= taken + day, F.lit(False)).cast("int")
    labelled = timed.withColumn("claim_in_14d", F.when(taken + day <= end, soon))
    return labelled.withColumn("split", F.when(taken + day <= limit, "train").when(
        (taken >= limit) & F.col("claim_in_14d").isNotNull(), "test"))


def fit_lead_time_model(frame: DataFrame, root: str, n_trees: int = FM.N_TREES) -> DataFrame:
    """Fit on the 'train' rows of a stored frame with features, save the model, score all rows and report on 'test'.

    Without both outcomes among the training rows there is nothing to learn, and each complete
    row gets the share of claims seen there (null where there are no training rows at all).
    """
    spark = frame.sparkSession
    known = FM.complete_rows(frame.where("split = 'train'")).withColumn("has_failed", F.col("claim_in_14d"))
    outcomes = [r[0] for r in known.select("has_failed").distinct().collect()]
    if len(outcomes) == 2:
        model = FM.train(known, n_trees=n_trees)
        model.write().overwrite().save(f"{root}/model")
        scored = FM.score(model, frame, "failure_probability")
    else:
        complete = F.col("vibration_x_g").isNotNull() & F.col("fuel_rail_pressure_psi").isNotNull()
        share = F.lit(float(outcomes[0]) if outcomes else None).cast("double")
        scored = frame.withColumn("failure_probability", F.when(complete, share))
    write_table(scored.select("vin", "snapshot_timestamp", "next_claim_date", "claim_in_14d", "split", "failure_probability"),
                f"{root}/scores")
    stored = spark.read.parquet(f"{root}/scores")
    judged = stored.where("split = 'test' and failure_probability is not null").withColumn(
        "predicted", (F.col("failure_probability") >= 0.5).cast("int"))
    write_table(M.classification_report(judged, "claim_in_14d", "predicted"), f"{root}/report")
    log.info("test report: %s", [r.asDict() for r in spark.read.parquet(f"{root}/report").collect()])
    return stored


def failure_lead_time_model(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The predicted chance of a claim within two weeks for every timed reading, with what followed."""
    vehicles, readings, claims = silver(spark, tables_dir)
    root = data_path(spark, tables_dir, "warranty", "lead_time")
    labelled = label_lead_time(readings.drop("active_dtcs"), claims, cutoff)
    frame = labelled.join(vehicles.select("vin", "fuel_pump_supplier"), "vin", "left")
    write_table(W.with_features(frame, W.supplier_levels(vehicles)), f"{root}/frame")
    return fit_lead_time_model(spark.read.parquet(f"{root}/frame"), root)


LEAD_TIME_LABELS_SQL = rf"""WITH t AS (
  SELECT vin, TRY_CAST(replace(snapshot_timestamp, 'T', ' ') AS TIMESTAMP) AS snapshot_timestamp FROM telemetry),
c AS (SELECT vin, TRY_CAST(replace(claim_date, 'T', ' ') AS TIMESTAMP) AS claim_date FROM claims),
n AS (SELECT t.vin, t.snapshot_timestamp, (SELECT min(claim_date) FROM c WHERE c.vin = t.vin AND claim_date > t.snapshot_timestamp
        AND claim_date <= TIMESTAMP '{W.AS_OF}') AS next_claim_date FROM t WHERE t.snapshot_timestamp IS NOT NULL),
l AS (SELECT *, CASE WHEN snapshot_timestamp + INTERVAL {LEAD_DAYS} DAY <= TIMESTAMP '{W.AS_OF}'
        THEN CAST(coalesce(next_claim_date <= snapshot_timestamp + INTERVAL {LEAD_DAYS} DAY, false) AS INTEGER) END AS claim_in_14d FROM n)
SELECT *, CASE WHEN snapshot_timestamp + INTERVAL {LEAD_DAYS} DAY <= TIMESTAMP '{CUTOFF}' THEN 'train'
  WHEN snapshot_timestamp >= TIMESTAMP '{CUTOFF}' AND claim_in_14d IS NOT NULL THEN 'test' END AS split FROM l"""
