"""Top-k search against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("shard_rows, query_rows", [(4096, 512), (150, 7)])
def test_best_matches_are_exact(spark, monkeypatch, shard_rows, query_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "QUERY_ROWS", query_rows)
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.2, (1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[50]
    vectors[:, 3] = np.abs(vectors[:, 3])
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(1500, None, None), (1501, [1.0, None], None), (1502, [math.nan] * 16, None),
           (1503, [math.inf] * 16, None), (1550, [], None), (None, [1.0] * 16, None), (1600, [0.5], None)]
    known = spark.createDataFrame(rows + odd + rows[:60], SCHEMA).select(
        F.col("vec_id").alias("id"), top_k.scaled(F.col("embedding")).alias("vector"))
    whole = np.vstack([np.floor(256 * vectors.astype(float)), np.zeros((2, 16))]).astype(np.int64)
    whole[-1, 0] = 128
    ids = [*range(1500), 1550, 1600]
    expected = []
    for query, q in zip(ids, whole):
        if query % 50 == 0:
            scores = sorted((-int(s), i) for s, i in zip(whole @ q, ids) if i != query)
            expected += [(query, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)]
    found = top_k.top_k(known, F.col("id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_shard_prunes_without_loss():
    random = np.random.default_rng(2)
    rows = (random.standard_t(2, (3000, 12)) * 50).astype(np.int64)
    shard = top_k.Shard(np.arange(3000), rows)
    for i in range(0, 3000, 150):
        ids, scores = shard.search(i, rows[i], 7)
        best = sorted((-int(s), j) for j, s in enumerate(rows @ rows[i]) if j != i)[:7]
        assert list(zip(-scores, ids)) == best


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1])], "id long, vector array<long>")
    assert top_k.top_k(one, F.col("id") % 50 == 0).count() == 0
    assert top_k.top_k(one.limit(0), F.col("id") % 50 == 0).count() == 0
