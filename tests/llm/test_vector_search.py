"""Exact search against all inner products, with ties, copies and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetwatch.llm.vector_search import nearest, search_block, whole_numbers


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_block_equals_all_products(spread):
    g = np.random.default_rng(2)
    centres = g.normal(size=(20, 8)) * 9
    vectors = np.floor(centres[g.integers(0, 20, 1500)] + spread * g.normal(size=(1500, 8)))
    ids = g.permutation(1500)
    scores, best = search_block(vectors[:200], ids[:200], vectors, ids, 5)
    product = vectors[:200] @ vectors.T
    product[np.arange(200), np.arange(200)] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, product.shape), -product), axis=1)[:, :5]
    assert (best == ids[order]).all() and (scores == np.take_along_axis(product, order, 1)).all()


def test_small_tables(spark, monkeypatch):
    monkeypatch.setattr("fleetwatch.llm.vector_search._CANDIDATES", 40)
    monkeypatch.setattr("fleetwatch.llm.vector_search._QUERIES", 3)
    g = np.random.default_rng(5)
    rows = [(i, [float(x) for x in g.normal(size=4)], 0) for i in range(300)]
    rows += [(300, None, 0), (350, [1.0, None, 0.0, 0.0], 0), (400, [math.nan] * 4, 0), (450, [math.inf, 0.0, 0.0, 0.0], 0),
             (None, [1.0] * 4, 0), (500, rows[100][1], None), (501, rows[100][1], 0), (550, [2.0], 0), (551, [], 0)]
    df = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"))
    used = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in used if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(used[q], v)), i) for i, v in used.items() if i != q)
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    got = nearest(df.where("vec_id % 50 = 0"), df)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    twice = df.unionByName(df.where("vec_id in (50, 100, 101)"))
    assert sorted(map(tuple, nearest(twice.where("vec_id % 50 = 0"), twice).collect())) == sorted(want)
    few = df.where("vec_id in (0, 1, 2)")
    assert nearest(few.where("vec_id = 0"), few).count() == 2
    assert nearest(df.limit(0), df).count() == 0 and nearest(df.limit(0), df.limit(0)).count() == 0
