"""Search by inner product over several blocks and cells."""

import numpy as np
from pyspark.sql import functions as F

import opsight.llm.vector_topk as search
from opsight.llm.vector_topk import top_k


def test_packs_of_queries_meet_all_blocks_without_a_broadcast(spark, monkeypatch, capsys):
    for name, value in dict(BLOCK_BYTES=100 * 5 * 8, QUERY_ROWS=20, CELL_ROWS=16).items():
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(3)
    middles = rng.integers(-60, 60, (8, 5))
    vectors = middles[np.arange(700) % 8] + rng.integers(-5, 5, (700, 5))
    vectors[600:] = vectors[7]  # many equal rows, so that ties decide
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<long>")
    found = top_k(df, F.col("vec_id") % 10 == 0, 5)
    products = vectors @ vectors.T
    want = [(q, rank, i, int(products[q, i])) for q in range(0, 700, 10)
            for rank, i in enumerate(sorted((i for i in range(700) if i != q), key=lambda i: (-products[q, i], i))[:5], 1)]
    assert sorted(map(tuple, found.collect())) == want
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out  # the packs, once for each block, don't fit in the driver
