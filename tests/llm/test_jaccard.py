"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetwatch.llm import jaccard
from fleetwatch.llm.jaccard import similar_documents
from fleetwatch.llm.scratch import Scratch

SCHEMA = "doc_id long, text string"


def brute(rows):
    """Component and set size of each document, by comparing all pairs."""
    sets = []
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


def made_up_documents(seed=3):
    """Random texts (made up for the test) with copies, edits, a shared passage and odd ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 4)))
    passage = [word() for _ in range(30)]
    rows = []
    for _ in range(60):
        base = [word() for _ in range(r.choice([3, 5, 8, 60, 200]))]
        for _ in range(r.choice([1, 1, 3, 6])):
            w = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                w[r.randrange(len(w))] = word()
            if r.random() < .3:
                w += passage
            rows.append(" ".join(w))
    long = [word() for _ in range(4000)]
    rows += [" ".join(long), " ".join(long[:3900]) + "\n", None, "", " \t\n", "one", "ONE", "One  two", "one two"]
    r.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed, large", [(3, 16), (4, 2)])
def test_components_equal_all_pairs(spark, seed, large, monkeypatch):
    monkeypatch.setattr("fleetwatch.llm.jaccard._LARGE", large)
    rows = made_up_documents(seed)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), Scratch(spark, "test"))
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_chain_of_edits_is_one_component(spark):
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(12):
        words[i * 20:i * 20 + 4] = [f"new{i}-{k}" for k in range(4)]
        rows.append((100 - i, " ".join(words)))
    got = similar_documents(spark.createDataFrame(rows, SCHEMA), Scratch(spark, "test")).collect()
    assert {r.component_id for r in got} == {89}
    assert sorted(map(tuple, got)) == brute(rows)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "x y"), (7, "A b c  d e f"), (8, None), (8, None)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", set_a string, n int")
    got = sorted(map(str, map(tuple, similar_documents(df, Scratch(spark, "test")).collect())))
    assert got == sorted(map(str, [(None, 2, None), (5, 2, 5), (5, 1, 5), (7, 2, 5), (8, 0, 8), (8, 0, 8)]))
    assert similar_documents(df.limit(0), Scratch(spark, "test")).count() == 0


def test_divide_skip_counts_exactly():
    from fleetwatch.llm.jaccard import _divide_skip, required_overlap
    r = np.random.default_rng(1)
    for _ in range(50):
        sets = [np.unique(r.integers(0, 80, r.integers(1, 70))) for _ in range(12)]
        query, others = sets[0], sets[1:]
        lists, members = np.concatenate(others), np.repeat(np.arange(11), [len(s) for s in others])
        order = np.argsort(lists, kind="stable")
        needed = required_overlap(len(query), np.array([len(s) for s in others]), 80)
        got = _divide_skip(query, lists[order], members[order], 11, needed)
        true = np.array([len(np.intersect1d(query, s)) for s in others])
        assert ((got >= needed) == (true >= needed)).all() and (got[true >= needed] == true[true >= needed]).all()


def test_different_texts_with_one_id_stay(spark):
    """Texts made up for the test."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a")), (2, text("b")), (2, text("c")), (2, text("c")), (2, text("a")), (3, text("b")), (4, None), (None, text("a"))]
    got = jaccard.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "test")).collect()
    assert sorted(r.text for r in got if r.text) == sorted([text("a"), text("a"), text("b"), text("c")])
    assert len(got) == 5
