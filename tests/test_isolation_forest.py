"""Isolation forest: flagged share, planted outliers, repeatability and reload."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.operators import isolation_forest as IF
from opsight.operators.sampling import nth_smallest


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), *map(float, rng.normal(size=3))) for i in range(3000)]
    rows += [(100000 + j, 40.0 + j, 40.0, 40.0) for j in range(3)]  # planted extreme points
    return spark.createDataFrame(rows, "id long, a double, b double, c double")


def test_share_outliers_and_repeatability(spark, data, tmp_path):
    model = IF.fit(data, ["a", "b", "c"], "id", n_trees=50, max_samples=128, contamination=0.1, seed=7)
    scored = model.transform(data).cache()
    share = scored.agg(F.avg("pred_is_anomaly")).first()[0]
    assert abs(share - 0.1) <= 0.005
    planted = scored.filter(F.col("id") >= 100000).agg(F.min("anomaly_score")).first()[0]
    typical = scored.filter(F.col("id") < 100000).agg(F.max("anomaly_score")).first()[0]
    assert planted > typical
    again = IF.fit(data.repartition(7), ["a", "b", "c"], "id", n_trees=50, max_samples=128, contamination=0.1, seed=7)
    assert again.threshold == model.threshold
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = IF.IsolationForestModel.load(spark, path)
    X = np.array([[0.0, 0.0, 0.0], [5.0, -5.0, 1.0], [np.nan, 0.0, 0.0]])
    a, b = model.raw_scores(X), loaded.raw_scores(X)
    assert np.allclose(a[:2], b[:2]) and np.isnan(a[2]) and np.isnan(b[2])


def test_sampling_and_threshold_do_not_depend_on_partitioning(spark, data):
    for trees, samples in ((10, 16), (40, 128)):  # fewer and more draws than the table has rows
        one, two = (IF.fit(d, ["a", "b", "c"], "id", trees, samples, 0.1, 7) for d in (data.coalesce(1), data.repartition(9)))
        assert one.threshold == two.threshold and one.node_rows().equals(two.node_rows())
    scores = [(i / 1000,) for i in range(1000)]
    assert nth_smallest(spark.createDataFrame(scores, "s double").repartition(5), "s", 900, 1000, 64, 20) == 0.899


def test_null_features_score_null(spark, data):
    model = IF.fit(data, ["a", "b", "c"], "id", n_trees=20, max_samples=64, seed=1)
    row = spark.createDataFrame([(1, None, 0.0, 0.0)], "id long, a double, b double, c double")
    out = model.transform(row).first()
    assert out.anomaly_score is None and out.pred_is_anomaly == 0


def test_average_path():
    assert list(IF.average_path([0, 1, 2])) == [0.0, 0.0, 1.0]
    assert abs(IF.average_path([256])[0] - (2 * (np.log(255) + IF.EULER_GAMMA) - 2 * 255 / 256)) < 1e-12
