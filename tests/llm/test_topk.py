"""Exact top-k against sorting all scores."""

import numpy as np

from reviewlens.llm import topk


def test_equals_sorting_all(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "SLICE", 3)
    monkeypatch.setattr(topk, "QUERIES", 4)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (300, 8))
    vectors[100:140] = vectors[7]  # many ties
    rows = [(k, [float(x) for x in row]) for k, row in enumerate(vectors)]
    bad = [(900, None), (950, [None] * 8), (901, [float("nan")] * 8), (902, [float("inf")] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, vector array<double>")
    found = topk.exact_top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank, int(v), int(scores[q, v])) for q in range(0, 300, 50)
                for rank, v in enumerate([v for v in np.lexsort((np.arange(300), -scores[q])) if v != q][:5], 1)}
    assert {(row.query_id, row["rank"], row.vec_id, row.score) for row in found} == expected and len(found) == len(expected)


def test_blocks_below_the_kth_score_are_left_out():
    rng = np.random.default_rng(1)
    parts = [(np.arange(50) + 50 * k, rng.integers(0, 10, (50, 4)) + 100 * k) for k in range(10)]
    ids, best, scored = topk.search(np.array([1000]), np.array([[1, 2, 3, 4]]), parts, 5)
    assert scored == 1 and (ids >= 450).all() and (np.diff(best) <= 0).all()


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id bigint, vector array<double>")
    assert sorted(map(tuple, topk.exact_top_k(table, table, 5).collect())) == [(0, 1, 50, 2), (50, 1, 0, 2)]
    assert topk.exact_top_k(table.limit(0), table, 5).count() == 0
