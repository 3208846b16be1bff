"""Nearest neighbours: recall and scores against scoring every vector."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm import neighbours


def plain_nearest(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_recall(spark, lengths, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_BLOCK", 50)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[7]  # many equal vectors: ties go to the smaller id
    if lengths == "mixed":
        vectors *= draw.uniform(0.5, 1.5, (600, 1)).astype(np.float32)
    ids = np.arange(600)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<float>")
    found = neighbours.nearest(table, table.where("id % 20 == 0"), 10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(by_query) == list(range(0, 600, 20))
    hits = 0
    for query, rows in by_query.items():
        expected = plain_nearest(ids, vectors.astype(float), query, 10)
        hits += len({i for i, _ in rows} & {i for i, _ in expected})
        exact = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        assert all(abs(exact[i] - s) < 1e-12 for i, s in rows)
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert hits / (10 * len(by_query)) >= 0.9
    if lengths == "equal":
        assert [i for i, _ in by_query[120]][:10] == [7, *range(100, 109)]


def test_one_very_long_vector(spark, monkeypatch):
    """It doesn't push the others into the same cells; nor do queries far from all others come back short."""
    monkeypatch.setattr(neighbours, "CELL_BLOCK", 50)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[3] *= 50
    vectors[20:, 0] = np.abs(vectors[20:, 0]) + 1
    vectors[0] = -np.eye(24)[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 15 == 0"), 20).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert found.index.tolist() == list(range(0, 1500, 15)) and found.map(len).eq(20).all()
    hits = [len(ids & {i for i, _ in plain_nearest(np.arange(1500), vectors, query, 20)}) for query, ids in found.items()]
    assert np.mean(hits) / 20 >= 0.9


def test_small_tables_are_searched_whole(spark):
    vectors = np.random.default_rng(6).normal(size=(10, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    assert neighbours.nearest(table, table, 20).count() == 10 * 9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 1.0]), (7, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    assert [tuple(r) for r in neighbours.nearest(table, table, 5).orderBy("query_id").collect()] == [(0, 1, 6, 1.0), (6, 1, 0, 1.0)]
    assert neighbours.nearest(table.limit(0), table.limit(0), 5).count() == 0
