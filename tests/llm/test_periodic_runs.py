"""Periodic runs: every run and collapsed text against a plain search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from fleetwatch.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period at every word."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q)):
                out.append((i, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_texts(seed, count):
    """Random words of small alphabets with planted repetitions, made up for the test."""
    rnd = random.Random(seed)
    for _ in range(count):
        words = []
        while rnd.random() < 0.8:
            period = [rnd.choice("abAé"[:rnd.randint(1, 4)]) for _ in range(rnd.randint(1, 23))]
            words += period * rnd.randint(1, 9) + period[:rnd.randint(0, len(period))]
        yield words


def test_runs_match_a_plain_search():
    texts = [*made_texts(1, 400), ["x"] * 300, ["x", "y", "x"] * 100]
    borders = np.cumsum([0, *map(len, texts)])
    hashes = np.array([hash(w) for t in texts for w in t], np.int64).astype(np.uint64)
    start, end, period = find_runs(hashes, borders)
    text = np.searchsorted(borders, start, "right") - 1
    got = [[] for _ in texts]
    for t, s, e, p in zip(text, start, end, period):
        got[t].append((s - borders[t], e - s, p))
    assert got == [plain_runs(t) for t in texts]
    assert sum(map(len, got)) > 300


def test_documents(spark):
    # Texts made up for the test: odd spaces, none at all, null, repeated rows and a very long one.
    texts = [None, "", " \n\t", "one", " a a\ta a\na  a ", "é b " * 9 + "end x", "no run here"] + \
            [" \n"[len(w) % 2].join(w) for w in made_texts(2, 60)] + ["go on " * 60_000]
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(4, texts[4], None, 2), (None, "b b b b b b", "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, runs int").repartition(3)
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows) and found[0].__fields__ == ["doc_id", "source", "runs", "collapsed"]
    for row in found:
        text = "b b b b b b" if row.doc_id is None else texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = plain_runs(words) if len(words) < 5000 else [(0, 120_000, 2)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_best_run_and_empty_table(spark):
    # 3 periods of "a b" with a rest against longer stretches; equal exponents go to the first.
    text = "x x x x x x y z a b a b a b a b a b a b q q q q q q"
    docs = spark.createDataFrame([(1, text), (2, "nothing")], "doc_id long, text string")
    one, two = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 0, 6, 1, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert run_digests(periodic_runs(docs.limit(0))).count() == 0
