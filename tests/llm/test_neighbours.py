"""Exact vector search against all inner products (vectors are made up for the test)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import neighbours


def plain(rows, k):
    """Every query's best rows, from all inner products; rows are (id, vector)."""
    width = max(len(v) for _, v in rows)
    padded = [(i, np.array(v + [0] * (width - len(v)), object)) for i, v in rows]
    want = []
    for query in {i for i, _ in rows if i % 20 == 0}:
        searched = {tuple(v): v for i, v in padded if i == query}.values()
        scores = sorted((-int(v @ q), i) for q in searched for i, v in padded if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(want)


@pytest.mark.parametrize("reach", [20, 300, 40_000])
def test_equals_all_inner_products(spark, monkeypatch, reach):
    """Small blocks, cells of one and of many values, a third of all vectors equal, repeated ids and short vectors."""
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 90)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    random = np.random.default_rng(reach)
    rows = [(i, random.integers(-reach, reach, 6).tolist()) for i in range(400)]
    rows = [(i, rows[0][1] if i % 3 == 0 else v) for i, v in rows]
    rows += [(40, rows[0][1])] * 30 + [(41, rows[1][1])] * 5 + [(60, rows[1][1]), (500, [reach]), (501, [])]
    data = spark.createDataFrame(rows, "id long, v array<long>")
    got = neighbours.top_k(data, "id", "v", F.col("id") % 20 == 0, k=9).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 9)


def test_few_rows(spark):
    rows = [(0, [1, 2]), (1, [3, -4]), (2, [0, 0])]
    data = spark.createDataFrame(rows, "id long, v array<long>")
    assert sorted(tuple(r) for r in neighbours.top_k(data, "id", "v", F.col("id") == 0).collect()) == [(0, 1, 2, 0), (0, 2, 1, -5)]
    assert neighbours.top_k(data, "id", "v", F.col("id") == 9).collect() == []
    assert neighbours.top_k(spark.createDataFrame([(0, []), (1, [])], data.schema), "id", "v", F.col("id") == 0).collect()[0].score == 0
