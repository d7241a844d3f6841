"""Hard negatives against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import opsight.llm.hard_negatives as hard
from opsight.llm.hard_negatives import cover_tree, hard_negatives


def by_all_products(rows, asks):
    """Rows are (id, label, vector); each is told apart by its place."""
    out = []
    for a, (anchor, label, vector) in enumerate(rows):
        if not asks(anchor):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, lab != label) for b, (i, lab, v) in enumerate(rows) if b != a)
        for positive, i, other in [s for s in scored if not s[2]][:5]:
            band = [(-s, j) for s, j, o in scored if o and -50 * positive <= -100 * s <= -95 * positive][:3]
            out += [(anchor, i, rank, j, -positive, s) for rank, (s, j) in enumerate(band, 1)]
    return sorted(out)


@pytest.fixture
def small_blocks(monkeypatch):
    """Several groups, blocks and packs on few rows."""
    for name, value in dict(BLOCK_ROWS=400, PACK_ROWS=20).items():
        monkeypatch.setattr(hard, name, value)


def test_negatives_are_those_of_all_products(spark, small_blocks):
    rng = np.random.default_rng(5)
    middles = rng.integers(-20, 20, (6, 5))
    rows = [(i, int(i % 4), (middles[i % 6] * (i % 3) + rng.integers(-9, 9, 5)).tolist()) for i in range(1500)]
    rows += [rows[7], rows[20], rows[20], (900, 1, [0] * 5), (901, 1, [0] * 5)]  # repeated rows, ties and zeros
    df = spark.createDataFrame([(i, lab, [float(x) for x in v], "own", 1) for i, lab, v in rows],
                               "vec_id long, label int, embedding array<float>, row string, group int")
    found = hard_negatives(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_products(rows, lambda i: i % 20 == 0)


def test_nulls_short_vectors_and_tables_without_pairs(spark):
    rows = [(0, 1, [2.0, 1.0]), (1, 1, [2.0]), (2, 2, [1.0]), (3, None, [1.0]), (4, 2, None), (None, 2, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 4, 2)]
    for few in (df.limit(0), df.limit(1), df.where("label = 1")):
        assert hard_negatives(few, F.lit(True)).count() == 0


def test_balls_cover_their_members():
    points = np.random.default_rng(2).normal(size=(3000, 4))
    order, balls = cover_tree(points)
    assert sorted(order) == list(range(3000))
    leaves = 0
    for centre, radius, first, last, child in balls:
        assert np.linalg.norm(points[order[first:last]] - points[centre], axis=1).max() <= radius + 1e-9
        leaves += (last - first) * (child == 0)
    assert leaves == 3000


def test_packs_of_anchors_are_not_broadcast(spark, small_blocks, capsys):
    rows = [(i, i % 2, [float(i % 7), float(i % 11)]) for i in range(1000)]
    hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 20 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [group" in plan and "BroadcastHashJoin [group" not in plan
