"""Benchmark hits against a search of every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from fleetwatch.llm.decontaminate import benchmark_hits, contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=13):
    out = []
    for doc, text in docs:
        w, hit, names = split(text), set(), set()
        for name, t in items:
            b = split(t)
            n = min(size, len(b))
            windows = {tuple(b[i:i + n]) for i in range(len(b) - n + 1)} if n else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
        out.append((doc, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out)


def made_up_tables():
    """Random texts (made up for the test) with whole, cut, repeated and altered passages."""
    r = random.Random(5)
    text = lambda n: " ".join("".join(r.choices("abÉ1", k=r.randint(1, 3))) + r.choice(["", ",", " -"]) for _ in range(n))
    items = [(i, text(r.choice([1, 2, 5, 13, 14, 40]))) for i in range(25)] + [(100, ""), (101, "?!"), (102, "A a a")]
    docs = [(0, None), (1, ""), (2, "?"), (3, "a"), (4, "a A a a a"), (5, items[3][1])]
    for i in range(120):
        parts = [text(r.choice([0, 5, 60]))]
        for _ in range(r.randint(0, 3)):
            w = r.choice(items)[1].split(" ")
            a = r.randint(0, len(w) // 2)
            parts += [" ".join(w[a:r.randint(a, len(w))]).upper(), text(r.choice([0, 1, 30]))]
        docs.append((10 + i, "; ".join(parts)))
    return docs, items


def test_hits_equal_a_full_search(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(benchmark_hits(d, b)).collect())) == brute(docs, items)
    rounds = contamination(benchmark_hits(d, b, item_bytes=1500)).collect()
    assert sorted(map(tuple, rounds)) == brute(docs, items)


def test_empty_tables_and_clashing_columns(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame([(*x, 1, "y") for x in docs[:9]], "doc_id long, text string, row int, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(benchmark_hits(d, b)).collect())) == brute(docs[:9], items)
    none = contamination(benchmark_hits(d, b.limit(0))).collect()
    assert len(none) == 9 and not any(r.n_hit or r.contaminated for r in none)
    assert contamination(benchmark_hits(d.limit(0), b)).count() == 0
