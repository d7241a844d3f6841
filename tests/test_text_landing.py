"""Landing of JSON and CSV files: each record once and unchanged, unreadable ones kept apart."""

import json

import pytest

from opsight.sources.schemas import TELEMETRY
from opsight.streaming.text_landing import land_text, landed_records, unreadable_records

ROWS = [("V1", 0.1 + 0.2, 1e-300, 123456789.98765433, "['P0087', 'P0325']", "2024-07-01 00:00:00.000001"),
        (" é, \"quoted\"\n漢字 \\ ", -0.0, None, None, None, None), ("V1", 0.1 + 0.2, None, 1.0, " ", "x")]


def csv_line(row):
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v) for v in row) + "\n"


def text_of(rows, fmt):
    if fmt == "csv":
        return ",".join(TELEMETRY.names) + "\n" + "".join(map(csv_line, rows))
    return "".join(json.dumps(dict(zip(TELEMETRY.names, row))) + "\n" for row in rows)


BAD = {"json": ['{"vin": "V9", "odometer_km": "far"}', '{"vin": "V9", "odometer_km": 1'],
       "csv": ["V9,far,1,1,[],x", "V9,1,2", "V9,1,1,1,[],x,more"]}


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_each_record_lands_once_with_exact_values(spark, tmp_path, fmt):
    source, out = tmp_path / "in", str(tmp_path / "bronze")
    source.mkdir()
    (source / f"a.{fmt}").write_text(text_of(ROWS, fmt))
    (source / f"b.{fmt}").write_text(text_of(ROWS[:1], fmt) + "\n".join(BAD[fmt]) + "\n")

    def run():
        land_text(spark, str(source), fmt, TELEMETRY, out, str(tmp_path / "ck"), max_files=1).awaitTermination()
        return sorted((tuple(r) for r in landed_records(spark, out, TELEMETRY).collect()), key=repr)

    landed = run()
    assert [r[:6] for r in landed] == sorted([*ROWS, ROWS[0]], key=repr)
    assert {(r[6], r[7].rsplit("/", 1)[1]) for r in landed} == {(fmt, f"a.{fmt}"), (fmt, f"b.{fmt}")}
    bad = unreadable_records(spark, out, TELEMETRY).collect()
    assert sorted(r["raw_record"].strip() for r in bad) == sorted(BAD[fmt])
    assert all(r["source_file"].endswith(f"b.{fmt}") for r in bad)
    assert run() == landed  # a restart repeats nothing
    (source / f"c.{fmt}").write_text(text_of(ROWS[1:2], fmt))
    assert len(run()) == len(landed) + 1


def test_a_csv_file_with_other_columns_is_refused(spark, tmp_path):
    (tmp_path / "in").mkdir()
    names = [*TELEMETRY.names[:2], *TELEMETRY.names[3:1:-1], *TELEMETRY.names[4:]]  # two sensors swapped
    (tmp_path / "in/a.csv").write_text(",".join(names) + "\nV1,1,2,3,[],x\n")
    with pytest.raises(Exception, match="CSV header"):
        land_text(spark, str(tmp_path / "in"), "csv", TELEMETRY, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert landed_records(spark, str(tmp_path / "out"), TELEMETRY).count() == 0
