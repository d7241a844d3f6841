"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting: each of the ``n_trees`` trees is grown on ``psi = min(max_samples, n)`` training
rows. A pool of at most ``n_trees x max_samples`` rows is drawn by keyed hash (see
:mod:`opsight.operators.sampling`), and each tree draws its own ``psi`` rows from it, by the
same rule at every table size. Trees are grown in parallel, one group per tree, with ``groupBy('tree').applyInPandas``; a tree holds at most
``2 psi - 1`` nodes, so the fitted model is small and is broadcast for scoring.

Scoring: a vectorised pandas UDF walks all trees for a whole Arrow batch at once. The
isolation score is ``2 ** (-mean path / c(psi))``; the model stores the exact ``1 - contamination``
quantile of training scores as its threshold and reports ``score - threshold``, so a
positive value flags an anomaly.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions import draws
from opsight.operators.sampling import nth_smallest, select_smallest

EULER_GAMMA = 0.5772156649015329
WALK_ROWS = 250  # rows that walk all trees at once
TREE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long"


def average_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[list]:
    """Grow one isolation tree; returns node rows [feature, threshold, left, right, size]."""
    nodes = [[-1, 0.0, -1, -1, len(X)]]
    stack = [(0, np.arange(len(X)), 0)]
    while stack:
        nid, idx, depth = stack.pop()
        nodes[nid][4] = len(idx)
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if cand.size == 0:
            continue
        f = int(cand[rng.integers(cand.size)])
        t = float(rng.uniform(lo[f], hi[f]))
        mask = sub[:, f] < t
        left, right = len(nodes), len(nodes) + 1
        nodes.append([-1, 0.0, -1, -1, 0])
        nodes.append([-1, 0.0, -1, -1, 0])
        nodes[nid][:4] = [f, t, left, right]
        stack.append((left, idx[mask], depth + 1))
        stack.append((right, idx[~mask], depth + 1))
    return nodes


@dataclass
class IsolationForestModel:
    """A fitted forest: padded node arrays of shape (n_trees, max_nodes) plus settings."""

    feature: np.ndarray
    threshold_at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    psi: int
    max_depth: int
    features: list[str]
    seed: int
    contamination: float
    threshold: float = 0.0
    name: str = "isolation-forest"
    extra: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]

    # -------------------------------------------------------------- scoring
    def _flat(self):
        """Flat walk tables: a leaf points to itself, and leaf_path holds depth + c(size)."""
        cached = self.extra.get("_flat") if isinstance(self.extra, dict) else None
        if cached is not None:
            return cached
        T, M = self.feature.shape
        own = np.arange(T * M).reshape(T, M)
        base = (np.arange(T) * M)[:, None]
        internal = self.feature >= 0
        left = np.where(internal, base + self.left, own)
        right = np.where(internal, base + self.right, own)
        thr = np.where(internal, self.threshold_at, np.inf)
        depth = np.zeros((T, M))
        for _ in range(self.max_depth):
            for child in (self.left, self.right):
                rows, cols = np.nonzero(internal)
                depth[rows, child[rows, cols]] = depth[rows, cols] + 1
        leaf_path = depth + average_path(np.maximum(self.size, 0))
        flat = (np.maximum(self.feature, 0).ravel(), thr.ravel(), left.ravel(), right.ravel(), leaf_path.ravel())
        self.extra = {**(self.extra or {}), "_flat": flat}
        return flat

    def raw_scores(self, X: np.ndarray) -> np.ndarray:
        """Isolation scores in (0, 1]; NaN for rows with a missing feature."""
        n, T = X.shape[0], self.n_trees
        out = np.full(n, np.nan)
        ok = ~np.isnan(X).any(axis=1)
        if not ok.any():
            return out
        feat, thr, left, right, leaf_path = self._flat()
        Xo = np.ascontiguousarray(X[ok])
        scores = np.empty(len(Xo))
        roots = (np.arange(T) * self.feature.shape[1])[:, None]
        children = np.column_stack([right, left]).ravel()
        for start in range(0, len(Xo), WALK_ROWS):
            Xf = Xo[start:start + WALK_ROWS].T.ravel()  # feature by feature
            m = len(Xf) // Xo.shape[1]
            column, places = feat * m, np.arange(m)
            # tree by tree, as the nodes of one tree fit in the processor's cache
            node = np.broadcast_to(roots, (T, m)).copy()
            for _ in range(self.max_depth):
                at = column.take(node, mode="clip")
                at += places
                goes_left = Xf.take(at, mode="clip") < thr.take(node, mode="clip")
                node *= 2
                node += goes_left
                node = children.take(node, mode="clip")
            scores[start:start + m] = np.ascontiguousarray(leaf_path.take(node).T).mean(axis=1)
        out[ok] = 2.0 ** (-scores / float(average_path(self.psi)))
        return out

    def score_column(self, spark: SparkSession, columns: list[str] | None = None) -> Column:
        """Column of ``raw score - threshold`` (null when a feature is null)."""
        columns = columns or self.features
        bc = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def _score(*cols: pd.Series) -> pd.Series:
            model = bc.value
            X = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            return pd.Series(model.raw_scores(X) - model.threshold)

        s = _score(*[F.col(c).cast("double") for c in columns])
        return F.when(~F.isnan(s), s)

    def transform(self, df: DataFrame, score_col: str = "anomaly_score", pred_col: str = "pred_is_anomaly") -> DataFrame:
        spark = df.sparkSession
        scored = df.withColumn(score_col, self.score_column(spark))
        return scored.withColumn(pred_col, F.when(F.col(score_col) > 0, 1).otherwise(0))

    # -------------------------------------------------------------- storage
    def node_rows(self) -> pd.DataFrame:
        T, M = self.feature.shape
        t, n = np.meshgrid(np.arange(T), np.arange(M), indexing="ij")
        keep = self.size.ravel() >= 0
        return pd.DataFrame({
            "tree": t.ravel()[keep].astype("int32"), "node": n.ravel()[keep].astype("int32"),
            "feature": self.feature.ravel()[keep].astype("int32"), "threshold": self.threshold_at.ravel()[keep],
            "left": self.left.ravel()[keep].astype("int32"), "right": self.right.ravel()[keep].astype("int32"),
            "size": self.size.ravel()[keep].astype("int64")})

    def save(self, spark: SparkSession, path: str) -> None:
        """Store trees as Parquet and settings as JSON, replacing an earlier model."""
        spark.createDataFrame(self.node_rows(), TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        meta = {"psi": self.psi, "max_depth": self.max_depth, "features": self.features, "seed": self.seed,
                "contamination": self.contamination, "threshold": self.threshold, "name": self.name,
                "n_trees": self.n_trees, "extra": {k: v for k, v in (self.extra or {}).items() if not k.startswith("_")}}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        nodes = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").toPandas()
        model = cls.from_nodes(nodes, meta["n_trees"], meta["psi"], meta["max_depth"], meta["features"], meta["seed"],
                               meta["contamination"], meta["name"])
        model.threshold = float(meta["threshold"])
        model.extra = meta.get("extra", {})
        return model

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, n_trees: int, psi: int, max_depth: int, features: list[str], seed: int,
                   contamination: float, name: str) -> "IsolationForestModel":
        M = int(nodes["node"].max()) + 1 if len(nodes) else 1
        shape = (n_trees, M)
        feature = np.full(shape, -1, dtype=np.int64)
        thr = np.zeros(shape)
        left = np.zeros(shape, dtype=np.int64)
        right = np.zeros(shape, dtype=np.int64)
        size = np.full(shape, -1, dtype=np.int64)
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        thr[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        size[t, n] = nodes["size"].to_numpy()
        return cls(feature, thr, left, right, size, psi, max_depth, list(features), seed, contamination, name=name)


def _tree_builder(seed: int, max_depth: int, n_features: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("key", kind="mergesort")
        X = np.column_stack([pdf[f"f{i}"].to_numpy(dtype=float) for i in range(n_features)])
        rng = np.random.default_rng([seed, tree])
        nodes = grow_tree(X, rng, max_depth)
        arr = np.array(nodes, dtype=object)
        return pd.DataFrame({
            "tree": np.int32(tree), "node": np.arange(len(nodes), dtype=np.int32),
            "feature": arr[:, 0].astype(np.int32), "threshold": arr[:, 1].astype(float),
            "left": arr[:, 2].astype(np.int32), "right": arr[:, 3].astype(np.int32), "size": arr[:, 4].astype(np.int64)})
    return build


def assign_trees(data: DataFrame, n: int, n_trees: int, psi: int, seed: int) -> DataFrame:
    """(tree, row) pairs: each tree gets psi distinct rows of ``data``, which has n, chosen by keyed draws."""
    per_tree = (data.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
                .withColumn("__h", draws.hash32([F.col("key"), F.col("tree")], "iforest_tree", seed)))
    # Keep (row, tree) pairs whose draw falls below a cut chosen so that about 2 psi rows per
    # tree survive; the psi smallest draws per tree are then exact whenever every tree kept
    # at least psi rows, which is checked (and the cut widened if needed).
    frac = min(1.0, 2.0 * psi / n)
    while True:
        cand = per_tree.filter(F.col("__h") < F.lit(int(frac * 4294967296)))
        fewest = cand.groupBy("tree").count().agg(F.min("count"), F.count(F.lit(1))).first()
        if frac >= 1.0 or (fewest[1] == n_trees and fewest[0] >= psi):
            break
        frac = min(1.0, frac * 2)
    w = Window.partitionBy("tree").orderBy("__h", "key")
    return cand.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= psi).drop("__r", "__h")


def fit(df: DataFrame, features: list[str], key: str, n_trees: int = 200, max_samples: int = 256,
        contamination: float = 0.10, seed: int = 42, name: str = "isolation-forest") -> IsolationForestModel:
    """Fit on rows of ``df`` with no null feature; ``key`` must be unique per row."""
    spark = df.sparkSession
    cols = [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    data = df.select(F.col(key).alias("key"), *cols).filter(
        F.greatest(*[F.col(f"f{i}").isNull().cast("int") for i in range(len(features))]) == 0)
    n = data.count()
    if n == 0:
        raise ValueError("no complete rows to fit the isolation forest")
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    pool = select_smallest(data, n_trees * max_samples, "key", "iforest_pool", seed, rows=n).filter("selected").drop("selected").persist()
    assigned = assign_trees(pool, min(n, n_trees * max_samples), n_trees, psi, seed)
    nodes = assigned.groupBy("tree").applyInPandas(_tree_builder(seed, max_depth, len(features)), TREE_SCHEMA)
    node_table = nodes.toPandas()
    pool.unpersist()
    model = IsolationForestModel.from_nodes(node_table, n_trees, psi, max_depth, features, seed, contamination, name)
    raw = data.select(model.score_column(spark, [f"f{i}" for i in range(len(features))]).alias("s")).persist()
    model.threshold = nth_smallest(raw, "s", math.ceil((1.0 - contamination) * n), n)
    raw.unpersist()
    model.extra = {**model.extra, "train_rows": n}
    return model
