"""Embedding and scoring take large batches in parts, with the results of single rows."""

import numpy as np
import pandas as pd
from opsight.operators.isolation_forest import IsolationForestModel, average_path, grow_tree


def test_scores_of_many_rows_are_those_of_walking_each_tree():
    rng = np.random.default_rng(2)
    trees = [grow_tree(rng.normal(size=(64, 3)), rng, 6) for _ in range(5)]
    nodes = pd.DataFrame([(t, n, *node) for t, tree in enumerate(trees) for n, node in enumerate(tree)],
                         columns=["tree", "node", "feature", "threshold", "left", "right", "size"])
    model = IsolationForestModel.from_nodes(nodes, 5, 64, 6, ["a", "b", "c"], 1, 0.1, "test")
    rows = rng.normal(size=(700, 3))
    rows[5, 1] = np.nan

    def path(tree, row):
        node, depth = tree[0], 0
        while node[0] >= 0:
            node, depth = tree[node[2] if row[node[0]] < node[1] else node[3]], depth + 1
        return depth + float(average_path(node[4]))

    want = [np.nan if np.isnan(r).any() else 2 ** (-np.mean([path(t, r) for t in trees]) / float(average_path(64))) for r in rows]
    np.testing.assert_allclose(model.raw_scores(rows), want, rtol=1e-12)
