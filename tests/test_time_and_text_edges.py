"""Results that must not depend on the process's time zone, white space or null columns."""

import os
import time

import pytest
from pyspark.sql import functions as F

from opsight.operators.calls import split_filter
from opsight.operators.text import normalise_label
from opsight.operators.warranty import silver_claims


@pytest.fixture
def far_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Pacific/Auckland"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before:
        os.environ["TZ"] = before
    time.tzset()


def test_split_and_cut_off_ignore_the_process_time_zone(spark, far_zone):
    calls = spark.sql("select timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) as call_start_ts from range(9000)")
    for split in ("TRAIN", "TEST"):
        last = calls.where(split_filter(split)).agg(F.max("call_start_ts")).first()[0]
        assert last.hour == 23  # splits end at midnight
    claims = spark.createDataFrame([("a", "v", "2024-12-31 23:30:00", "d", 1.0, 1.0), ("b", "v", "2025-01-01 00:30:00", "d", 1.0, 1.0)],
                                   "claim_id string, vin string, claim_date string, primary_defect string, repair_cost double, labor_hours double")
    assert [r["claim_id"] for r in silver_claims(claims, "2025-01-01").collect()] == ["a"]


def test_label_with_line_breaks_and_tabs(spark):
    row = spark.range(1).select(normalise_label(F.lit("\n\t positive.\n")).alias("label")).first()
    assert row["label"] == "Positive"
