"""Periodic runs against a search that tries every period."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from opsight.llm.periodic_runs import collapsed, find_runs, periodic_runs, run_report


def by_all_periods(words):
    """Stretches of each period in turn; a period that a shorter one explains isn't the smallest."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


block = st.lists(st.sampled_from("abc"), min_size=1, max_size=5)
periodic_text = st.lists(st.tuples(block, st.integers(1, 7)), max_size=6).map(lambda parts: [w for b, n in parts for w in b * n])


@settings(max_examples=1500, deadline=None)
@given(st.lists(periodic_text, max_size=4))
def test_runs_are_those_of_all_periods(texts):
    assert find_runs(texts) == [by_all_periods(words) for words in texts]


def test_long_periods_and_many_repeats():
    rng = np.random.default_rng(3)
    long_block = [f"w{i}" for i in rng.integers(0, 300, 700)]
    line = "this line comes back between other words".split()
    scattered = [w for i in range(400) for w in (*line, f"x{i}")]
    texts = [["a"] * 5000, ["a", "b"] * 900, long_block * 5 + ["end"], scattered, long_block]
    assert find_runs(texts) == [[(0, 5000, 1)], [(0, 1800, 2)], [(0, 3500, 700)], [], []]
    assert collapsed(texts[2], find_runs(texts)[2]) == [*long_block, "end"]


def test_odd_rows_and_columns_of_the_same_name(spark):
    texts = [None, "", " \n\t", "no run here", "go " * 6, "go " * 6, "é é x" + " ab cd" * 4, "go " * 300_000]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, periodic string, runs int")
    rows = {r["doc_id"]: r["periodic"] for r in periodic_runs(docs).collect()}
    assert [rows[i]["n_words"] for i in range(8)] == [0, 0, 0, 3, 6, 6, 10, 300_000]
    assert [[tuple(r) for r in rows[i]["runs"]] for i in range(8)] == [
        [], [], [], [], [(0, 6, 1)], [(0, 6, 1)], [(2, 8, 2)], [(0, 300_000, 1)]]
    assert rows[6]["collapsed"] == "é é x ab cd" and rows[7]["collapsed"] == "go" and rows[0]["collapsed"] == ""
    assert periodic_runs(docs.limit(0)).count() == 0 == run_report(docs.limit(0)).count()


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 8 + "y z " * 4 + "end"), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 8, 1, 8000) and tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,8,1\n8,8,2\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"x y z end").hexdigest()
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
