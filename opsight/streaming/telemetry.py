"""Streaming jobs over vehicle telemetry and risk scores: bronze landing and alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsight.operators import warranty as W
from opsight.sources import schemas
from opsight.streaming.common import await_query, job_root, read_output, source_path, with_trigger

BRONZE_SCHEMA = ("vin string, odometer_km double, vibration_x_g double, fuel_rail_pressure_psi double, "
                 "active_dtcs string, snapshot_timestamp string, source_file string")
ALERT_SCHEMA = "vin string, snapshot_timestamp timestamp_ntz, codes array<string>, vibration_x_g double, priority string"
RISK_ALERT_SCHEMA = "vin string, scored_at timestamp_ntz, failure_probability double, message string"
RISK_STATE_SCHEMA = "scored_at timestamp_ntz, failure_probability double"
RISK_LIMIT = 0.8


def _file_sink(df: DataFrame, out: str, checkpoint: str, schedule: str | None):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, schedule).start(out)


def land_bronze(spark: SparkSession, source: str, out: str, checkpoint: str, schedule: str | None = None,
                max_files: int | None = None):
    """Land arriving raw telemetry files unchanged, with the name of each record's file."""
    reader = spark.readStream.schema(schemas.TELEMETRY)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(source)
    return _file_sink(raw.select("*", F.col("_metadata.file_path").alias("source_file")), out, checkpoint, schedule)


def telemetry_bronze_landing(spark: SparkSession, tables_dir: str, schedule: str | None = None) -> DataFrame:
    """Land arriving telemetry files into the bronze table, each record once; returns the table."""
    root = job_root(spark, "telemetry_bronze", tables_dir)
    await_query(land_bronze(spark, source_path(tables_dir, "telemetry"), f"{root}/bronze", f"{root}/checkpoint", schedule), schedule)
    return read_output(spark, f"{root}/bronze", BRONZE_SCHEMA)


def vibration_alert_rows(readings: DataFrame) -> DataFrame:
    """High-priority alerts: vibration above 4.5 g with the crank-sensor code reported."""
    silver = W.silver_telemetry(readings)
    hit = (F.col("vibration_x_g") > W.VIBRATION_LIMIT_G) & F.array_contains("active_dtcs", W.CRANK_SENSOR_CODE)
    return silver.filter(F.coalesce(hit, F.lit(False))).select(
        "vin", "snapshot_timestamp", F.col("active_dtcs").alias("codes"), "vibration_x_g", F.lit("High").alias("priority"))


def vibration_alerts(spark: SparkSession, tables_dir: str, schedule: str | None = None) -> DataFrame:
    """Append a High alert for every live reading above 4.5 g with code P0325; returns the alerts."""
    root = job_root(spark, "vibration_alerts", tables_dir)
    stream = spark.readStream.schema(schemas.TELEMETRY).parquet(source_path(tables_dir, "telemetry"))
    await_query(_file_sink(vibration_alert_rows(stream), f"{root}/alerts", f"{root}/checkpoint", schedule), schedule)
    return read_output(spark, f"{root}/alerts", ALERT_SCHEMA)


def risk_message(vin: str) -> str:
    return f"Vehicle {vin} has crossed the 80% risk threshold. Schedule proactive pump replacement."


def _crossings(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per VIN: accept scores newer than the held one; alert when one moves above the limit."""
    (vin,) = key
    held_ts, held_p = (state.get if state.exists else (None, None))
    rows = pd.concat(list(batches), ignore_index=True).sort_values(
        ["written_at", "scored_at", "failure_probability"], kind="mergesort")
    out = []
    for ts, p in zip(rows["scored_at"], rows["failure_probability"]):
        if held_ts is not None and ts <= held_ts:
            continue
        if p > RISK_LIMIT and (held_p is None or held_p <= RISK_LIMIT):
            out.append((vin, ts, float(p), risk_message(vin)))
        held_ts, held_p = ts, float(p)
    if held_ts is not None:
        state.update((held_ts, held_p))
    if out:
        yield pd.DataFrame(out, columns=["vin", "scored_at", "failure_probability", "message"])


def risk_alert_stream(scores: DataFrame) -> DataFrame:
    """Stateful per-VIN crossing detection over a stream of risk scores."""
    valid = scores.filter(F.col("failure_probability").isNotNull()).select("vin", "scored_at", "failure_probability", "written_at")
    return valid.groupBy("vin").applyInPandasWithState(
        _crossings, RISK_ALERT_SCHEMA, RISK_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def risk_crossing_alerts(spark: SparkSession, tables_dir: str, schedule: str | None = None) -> DataFrame:
    """One message per vehicle each time its accepted score moves above 0.8; returns the alerts."""
    root = job_root(spark, "risk_alerts", tables_dir)
    stream = spark.readStream.schema(schemas.RISK_SCORES).parquet(source_path(tables_dir, "risk_scores"))
    await_query(_file_sink(risk_alert_stream(stream), f"{root}/alerts", f"{root}/checkpoint", schedule), schedule)
    return read_output(spark, f"{root}/alerts", RISK_ALERT_SCHEMA)


def _vibration_alerts_sql() -> str:
    from opsight.plans.warranty import _SILVER_SQL
    return f"""WITH {_SILVER_SQL}
SELECT vin, snapshot_timestamp, active_dtcs AS codes, vibration_x_g, 'High' AS priority FROM st
WHERE vibration_x_g > 4.5 AND list_contains(active_dtcs, 'P0325')"""


VIBRATION_ALERTS_SQL = _vibration_alerts_sql()


# In arrival order a score is accepted exactly when its time is later than every earlier
# score's time for that vehicle, so the stateful job has this batch equivalent.
RISK_CROSSING_ALERTS_SQL = """WITH s AS (
  SELECT vin, scored_at, failure_probability,
         row_number() OVER (PARTITION BY vin ORDER BY written_at, scored_at, failure_probability) AS seq
  FROM risk_scores WHERE failure_probability IS NOT NULL),
m AS (SELECT *, max(scored_at) OVER (PARTITION BY vin ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
      FROM s),
a AS (SELECT *, lag(failure_probability) OVER (PARTITION BY vin ORDER BY seq) AS held_p
      FROM m WHERE held IS NULL OR scored_at > held)
SELECT vin, scored_at, failure_probability,
  'Vehicle ' || vin || ' has crossed the 80% risk threshold. Schedule proactive pump replacement.' AS message
FROM a WHERE failure_probability > 0.8 AND (held_p IS NULL OR held_p <= 0.8)"""
