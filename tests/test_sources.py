"""Readers and writers: CSV round trip with arrays, optional sources, landing raw files, column helpers."""

import os
import tempfile

from pyspark.sql import functions as F

from opsight.sources import schemas
from opsight.sources.tables import add_column_if_missing, land_files, read_csv, read_optional, update_where, write_csv


def test_csv_round_trip_keeps_arrays(spark):
    root = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    df = spark.createDataFrame([("V1", ["P0087", "P0325"]), ("V2", []), ("V3", None)], "vin string, codes array<string>")
    write_csv(df, root + "/out")
    back = read_csv(spark, root + "/out", "vin string, codes string").withColumn("codes", F.from_json("codes", "array<string>"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_optional_source(spark):
    missing = read_optional(spark, "/tmp/does-not-exist-" + os.urandom(4).hex(), schemas.CLAIMS)
    assert missing.count() == 0 and missing.schema == schemas.CLAIMS


def test_land_files_keeps_values_and_file(spark):
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    os.makedirs(root + "/in")
    with open(root + "/in/a.json", "w") as f:
        f.write('{"vin": "V1", "odometer_km": 10.5, "active_dtcs": "[]", "snapshot_timestamp": "2024-07-01T00:00:00"}\n')
        f.write('{"vin": "V2", "odometer_km": 3.0}\n')
    out = land_files(spark, root + "/in", schemas.TELEMETRY, root + "/bronze")
    rows = {r.vin: r for r in out.collect()}
    assert rows["V1"].snapshot_timestamp == "2024-07-01T00:00:00" and rows["V2"].active_dtcs is None
    assert all(r.source_file.endswith("/in/a.json") for r in rows.values())


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    df = add_column_if_missing(df, "dataset_split", "string")
    assert add_column_if_missing(df, "v", "int").schema["v"].dataType.simpleString() == "string"
    out = update_where(df, {"dataset_split": F.lit("TRAIN")}, F.col("id") == 1)
    assert sorted((r.id, r.dataset_split) for r in out.collect()) == [(1, "TRAIN"), (2, None)]
