"""The mix against a direct loop over sources and budgets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.mixing import mix, source_targets, word_count


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share out the total by weight, again and again without the capped sources."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        for s in full or free:
            out[s] = most * sizes[s] if full else weight[s] * level
        if not full:
            break
        left -= sum(out[s] for s in full)
        free -= full
    return out


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_repeated_sharing(spark, seed):
    r = random.Random(seed)
    sizes = {s: r.choice([0, 3, 50, 1000, 40_000]) for s in ["a", "B", "é", "z", "", "𝄞", None, "src1", "src10"]}
    sizes["big"] = 10
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {x.source: x.target for x in source_targets(df).collect()}
    assert got == pytest.approx(targets(sizes))


def test_budgets_are_met_exactly(spark, monkeypatch):
    monkeypatch.setattr("fleetwatch.llm.mixing._BLOCK", 50)
    r = random.Random(2)
    rows = [(i, r.choice(["hot", "hot", "b", "c", None]), "w " * r.choice([0, 1, 30, 500])) for i in range(900)]
    rows += [(900, "tiny", "a b"), (901, "void", None), (902, "b", None), (3, "b", "x y z\tq"), (3, "b", "x y z\tq"),
             (None, "c", "one two")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("x"))
    got = mix(df.repartition(3), word_count(F.col("text"))).collect()
    assert len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for x in got:
        size[x.source] += x.size
        taken[x.source] += x.taken
        target[x.source] = x.target
        assert x.source_size >= x.size and 0 <= x.taken <= 3 * x.size
    assert target == pytest.approx(targets(size))
    assert all(0 <= target[s] - taken[s] < 1 + 1e-6 for s in size)
    parts = sum(0 < x.taken % x.size for x in got if x.size)
    assert parts <= len(size)
    again = mix(df.repartition(7), word_count(F.col("text"))).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix(df.limit(0), word_count(F.col("text"))).count() == 0
