"""Recall and scores against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from regstats.llm import vector_search
from regstats.llm.vector_search import nearest


def test_recall_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    x[100:400] = x[100]  # one vector a third of the time
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x.astype(np.float32))]
    x = np.array([r[1] for r in rows])
    odd = [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] * 12, 0), (2003, [None] * 12, 0), (2004, [1.0], 0), (3, rows[3][1], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        scores = x @ x[q]
        order = sorted((i for i in range(900) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len({i for _, i, _ in found} & set(order))
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert np.allclose([s for _, _, s in found], scores[[i for _, i, _ in found]], atol=1e-12)
    assert hits >= 0.9 * 10 * len(got)


def test_few_and_no_candidates(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r["id"], r["rank"]) for r in nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(frame.where("false"), frame).count() == 0


@pytest.mark.parametrize("n, clusters", [(3000, 0), (9000, 300)])
def test_recall_at_two_sizes(spark, monkeypatch, n, clusters):
    """Lists are split and grow in number here; clustered vectors need few of them."""
    monkeypatch.setattr(vector_search, "PART", 100)
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 24))
    if clusters:
        x = x * 0.1 + np.repeat(rng.normal(size=(clusters, 24)), n // clusters, axis=0)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest(frame, frame.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, n, 50):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r["id"] for r in found if r["query_id"] == q} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * n / 50
    index = vector_search.Index(x, float(np.linalg.norm(x, axis=1).max()), 90)
    assert (index.enough_lists(x, 10) < 30) == bool(clusters)
