"""Text parsers checked against a plain-Python version on generated well-formed and broken inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsight.functions.parsing import parse_code_list, parse_date_text, parse_timestamp_text


def py_timestamp(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", s):
        return None
    try:
        date, time = s[:10], s[11:]
        frac = time[9:] if len(time) > 8 else ""
        base = dt.datetime.strptime(date + " " + time[:8], "%Y-%m-%d %H:%M:%S")
        return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None


def py_codes(s):
    if s is None or not re.fullmatch(r"\[\s*('[^']*'(\s*,\s*'[^']*')*)?\s*\]", s):
        return None
    return re.findall(r"'([^']*)'", s)


def py_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( 00:00:00)?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


stamps = st.one_of(
    st.builds(lambda d, sep, frac: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac,
              st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
              st.sampled_from([" ", "T", "  ", "/"]), st.sampled_from(["", ".5", ".123456", ".1234567", "."])),
    st.sampled_from(["2024-02-30 10:00:00", "2024-13-01 00:00:00", "", "2024-07-01", "junk"]),  # made-up broken values
    st.none())
lists = st.one_of(
    st.lists(st.sampled_from(["P0087", "P0325", "U0100", ""]), max_size=4).map(lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]"),
    st.sampled_from(["[", "['P0087'", "P0087", "['P0087',]", "[ ]", "['a','b']"]), st.none())
dates = st.one_of(st.dates(min_value=dt.date(2000, 1, 1)).map(lambda d: d.isoformat()),
                  st.dates(min_value=dt.date(2000, 1, 1)).map(lambda d: d.isoformat() + " 00:00:00"),
                  st.sampled_from(["2024-02-30", "2024-01-01 12:00:00", "01/02/2024", ""]), st.none())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(stamps, lists, dates), min_size=1, max_size=60))
def test_parsers_match_python(spark, rows):
    df = spark.createDataFrame(rows, "t string, c string, d string")
    got = df.select(parse_timestamp_text("t").alias("t"), parse_code_list("c").alias("c"), parse_date_text("d").alias("d")).collect()
    for (t, c, d), r in zip(rows, got):
        assert r.t == py_timestamp(t), t
        assert r.c == py_codes(c), c
        assert r.d == py_date(d), d
