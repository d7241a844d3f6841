"""Monthly risk scores, mileage without failures and clusters of failures."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from opsight.operators import reliability as R
from opsight.plans import fleet_monitoring as Q
from tests.conftest import assert_same


def test_reports_match_reference_sql(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert_same(Q.failure_free_mileage(spark, tables), tables, Q.FAILURE_FREE_MILEAGE_SQL)
        assert_same(Q.failure_clustering(spark, tables), tables, Q.FAILURE_CLUSTERING_SQL)


def test_vehicles_observed_without_failure_count_as_long_as_they_are_seen(spark):
    lives = spark.createDataFrame([("s", 10.0, 1), ("s", 20.0, 0), ("s", 3000.0, 1)], "fuel_pump_supplier string, last_km double, failed int")
    found = {r["odometer_km"]: (r["at_risk"], round(r["surviving_share"], 9)) for r in R.surviving_share(lives).collect()}
    assert found == {10.0: (3, round(2 / 3, 9)), 3000.0: (1, 0.0)}


def test_whole_job_scores_each_vehicle_once_a_month(spark, odd_dir):
    scores = Q.fleet_risk_monitoring(spark, odd_dir).cache()
    assert 0 < scores.count() == scores.select("vin", "scored_at").distinct().count()
    assert scores.where((F.col("crossed") == 1) != F.col("message").isNotNull()).count() == 0
