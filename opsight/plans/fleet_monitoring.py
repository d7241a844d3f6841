"""Monitoring of the fleet: monthly risk scores with alerts, mileage without failures, clusters of failures."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import failure_model as FM
from opsight.operators import reliability as R
from opsight.operators import warranty as W
from opsight.plans.warranty import _SILVER_SQL, model_frame, silver, silver_claims, silver_vehicles
from opsight.session import fresh_path, path_exists
from opsight.sources.tables import write_table

RUN_TIMES = ("2024-08-01", "2024-09-01", "2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01")
ALERT_LIMIT = 0.8
SCORES = "vin string, failure_probability double, previous_probability double, crossed int, message string, scored_at timestamp_ntz"


def score_fleet(readings: DataFrame, model: RandomForestClassificationModel, run_times: list[str], root: str) -> DataFrame:
    """Score each run's last month of readings, append scores and alerts below ``root``, and return all scores.

    ``readings`` has features and snapshot_timestamp. Scores and alerts lie in a folder per run, and a
    run whose folder is complete is not done again; so a repeated or resumed job adds nothing twice. A
    vehicle's previous score comes from its latest earlier run that has one. Runs are done in order of time.
    """
    spark = readings.sparkSession
    for run_time in sorted(run_times):
        scores, alerts = (f"{root}/{table}/scored_at={run_time}" for table in ("scores", "alerts"))
        moment, taken = F.lit(run_time).cast("timestamp_ntz"), F.col("snapshot_timestamp")
        if not path_exists(spark, f"{scores}/_SUCCESS"):
            month = FM.complete_rows(readings.where((taken >= moment - F.expr("INTERVAL 1 MONTH")) & (taken < moment)))
            highest = FM.score(model, month, "p").groupBy("vin").agg(F.max("p").alias("failure_probability"))
            earlier = stored_scores(spark, root).where(F.col("scored_at") < moment).groupBy("vin").agg(
                F.max_by("failure_probability", "scored_at").alias("previous_probability"))
            crossed = (F.col("failure_probability") > ALERT_LIMIT) & (F.coalesce("previous_probability", F.lit(0.0)) <= ALERT_LIMIT)
            message = F.concat(F.lit("Vehicle "), F.col("vin"), F.lit(
                " has crossed the 80% risk threshold. Schedule proactive pump replacement."))
            write_table(highest.join(earlier, "vin", "left").select(
                "vin", "failure_probability", "previous_probability", crossed.cast("int").alias("crossed"),
                F.when(crossed, message).alias("message")), scores)
        if not path_exists(spark, f"{alerts}/_SUCCESS"):
            write_table(spark.read.parquet(scores).where("crossed = 1").select("vin", "failure_probability", "message"), alerts)
    return stored_scores(spark, root)


def stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores of all runs so far."""
    if not path_exists(spark, f"{root}/scores"):
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(f"{root}/scores")


def fleet_risk_monitoring(spark: SparkSession, tables_dir: str, run_times: tuple[str, ...] = RUN_TIMES, root: str | None = None) -> DataFrame:
    """Each vehicle's failure risk month by month, with an alert where it newly exceeds 80 %.

    The model is fitted in the first run below ``root`` and used from then on. Without ``root`` a new
    history is begun.
    """
    root = root or fresh_path(spark, "fleet_monitoring")
    readings = model_frame(spark, tables_dir)
    if not path_exists(spark, f"{root}/model/metadata/_SUCCESS"):
        FM.train(FM.complete_rows(readings.where("split = 'train'"))).write().overwrite().save(f"{root}/model")
    model = RandomForestClassificationModel.load(f"{root}/model")
    return score_fleet(readings, model, list(run_times), root).select(
        "vin", "scored_at", "failure_probability", "previous_probability", "crossed", "message")


def failure_free_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vehicles that reach each mileage without a warranty claim, per fuel-pump supplier."""
    return R.surviving_share(R.observed_mileage(*silver(spark, tables_dir)))


FAILURE_FREE_MILEAGE_SQL = f"""WITH {_SILVER_SQL}, f AS (SELECT vin, min(claim_date) AS d FROM sc GROUP BY vin),
l AS (SELECT sv.vin, fuel_pump_supplier AS s, max(odometer_km) AS km, f.vin IS NOT NULL AS failed FROM sv JOIN st ON st.vin = sv.vin
  LEFT JOIN f ON f.vin = sv.vin WHERE snapshot_timestamp IS NOT NULL AND (d IS NULL OR snapshot_timestamp <= d) GROUP BY ALL),
k AS (SELECT s, km, count(*) AS n FROM l WHERE failed GROUP BY ALL),
r AS (SELECT k.*, (SELECT count(*) FROM l WHERE l.s IS NOT DISTINCT FROM k.s AND l.km >= k.km) AS at_risk FROM k)
SELECT s AS fuel_pump_supplier, km AS odometer_km, n AS failures, at_risk,
  (SELECT product(1 - q.n / q.at_risk) FROM r q WHERE q.s IS NOT DISTINCT FROM r.s AND q.km <= r.km) AS surviving_share FROM r"""


def failure_clustering(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Whether failures cluster in some assembly plants, or only follow some suppliers' fuel pumps."""
    return R.failure_clusters(silver_vehicles(spark, tables_dir), silver_claims(spark, tables_dir, W.AS_OF), limit)


FAILURE_CLUSTERING_SQL = f"""WITH {_SILVER_SQL},
v AS (SELECT assembly_plant AS a, fuel_pump_supplier AS s, CAST(vin IN (SELECT vin FROM sc) AS INTEGER) AS f FROM sv),
e AS (SELECT *, avg(f) OVER (PARTITION BY s) AS by_s, avg(f) OVER (PARTITION BY a) AS by_a FROM v),
u AS (SELECT 'assembly_plant' AS factor, a AS value, f, by_s AS p FROM e UNION ALL SELECT 'fuel_pump_supplier', s, f, by_a FROM e),
g AS (SELECT factor, value, count(*) AS n, sum(f) AS f, sum(p) AS e, sum(p * (1 - p)) AS v FROM u GROUP BY ALL)
SELECT factor, value, n AS vehicles, f AS failures, e AS expected_failures, CASE WHEN v > 0 THEN (f - e) / sqrt(v) END AS z_score,
  CASE WHEN v > 0 AND (f - e) / sqrt(v) > 3 THEN 1 ELSE 0 END AS is_cluster FROM g"""
