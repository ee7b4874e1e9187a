"""Personal data: patterns against plain expressions, the decoder against all labellings."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from fleetwatch.llm import private_data as P

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            odd = sum(int(d) for d in digits[::-1][::2])
            even = sum(int(d) * 2 - 9 * (int(d) > 4) for d in digits[::-1][1::2])
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 12 <= len(digits) <= 19 and (odd + even) % 10 == 0
                    or kind == 3 and 9 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_plain_expressions():
    r = random.Random(4)
    pieces = ["a", "b.c", "@", ".", "-", "+", "1", "25", "255", "4.", "300", " ", "(", ")", "é", "٣", "_", "4111111111111111",
              "+1 (555) 010-0199", "\n", "me@x.org"]
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randint(0, 12)))
        assert P.pattern_spans(text) == plain_spans(text), text
    assert P.pattern_spans("1" * 300_000 + "." + "a" * 300_000) == []


def test_decoder_finds_the_best_labelling():
    g = np.random.default_rng(0)
    model = P.ShapeModel()
    model.shapes = g.normal(size=model.shapes.shape)
    model.shapes[:, ::2, 0] += 2
    model.turns = g.normal(size=model.turns.shape)
    for _ in range(30):
        lengths = g.integers(0, 6, 4)
        borders = np.concatenate([[0], np.cumsum(lengths)])
        shapes = g.integers(1, 40, borders[-1])
        at, label = model.decode(shapes, borders)
        got = np.zeros(len(shapes), int)
        got[at] = label
        for a, b in zip(borders, borders[1:]):
            s = np.concatenate([[0], shapes[a:b], [0]])
            score = model.scores(np.stack([s[:-2], s[1:-1], s[2:]], axis=1))
            value = lambda y: sum(score[i][k] for i, k in enumerate(y)) + sum(model.turns[i, j] for i, j in zip(y, y[1:]))
            best = max(itertools.product(range(5), repeat=b - a), key=value)
            assert tuple(got[a:b]) == best


def made_up_documents(n=500):
    """Random texts with invented addresses and numbers, some broken on purpose."""
    r = random.Random(9)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(2, 7)))
    items = [lambda: f"{word()}@{word()}.example.org".replace("é", "e"), lambda: "10.1.2.3", lambda: "4111 1111 1111 1111",
             lambda: f"+1 ({r.randint(200, 999)}) 555-0{r.randint(100, 199)}", lambda: f"{r.randint(1, 99)}", word]
    return [(i, " ".join(r.choice(items)() if r.random() < .1 else word() for _ in range(r.choice([1, 40, 200])))) for i in range(n)]


#: Sentences made up for the test, none of which the model has seen.
HELD_OUT = """
Ask {email|maria (at) example (dot) org} about it.
Applications to {email|jobs.berlin (at) example (dot) com} please.
I am {email|karl-heinz(at)example(dot)net} there.
Phone us: {phone|(555) 010-0137} today.
Please call {phone|555-010-0162} again.
She left {phone|555 010 0119} as her number.
Fax: {phone|0221/5550188} only.
Try {phone|1-800-555-0177} at night.
The desk has {phone|(555) 010 0103} now.
Parcel 7312345678901234 is late.
In 2019 about 31 000 of 52 000 voted (60 percent).
The file has 2500000 rows, 120 columns and 3.5 GB.
Version 4.12.1 came on 2022-11-30 at 09:15.
We stay at the dot (in the middle) of the map.
"""


def test_added_spans_are_right_on_held_out_sentences(spark):
    rows = [(i, x, P.labelled_words(x)[0]) for i, x in enumerate(HELD_OUT.strip().split("\n"))]
    got = P.find_private_data(spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string"), P.learned_model())
    spans = {r.doc_id: r.spans for r in got.collect()}
    assert all(r.base == "" for r in got.collect())
    found, want = set(), set()
    for i, marked, text in rows:
        want |= {(i, m[1], m[2]) for m in P._MARKED.finditer(marked)}
        for kind, a, b in (x.split(":") for x in spans[i].split(",") if x):
            found.add((i, kind, text[int(a):int(b)].strip("()") if kind == "email" else text[int(a):int(b)]))
    assert len(found & want) >= .9 * len(found) and len(found & want) >= .7 * len(want), (found - want, want - found)


def test_pattern_spans_stay_and_odd_rows(spark):
    rows = made_up_documents()
    many = "4111111111111111, (555) 010-0137; " * 100_000
    odd = [(None, "a@b.cd"), (9000, None), (9001, ""), (9002, many), (9002, "(555) 555-0100")]
    docs = spark.createDataFrame([(*x, "z") for x in rows + odd], "doc_id long, text string, base string")
    found = P.find_private_data(docs, P.learned_model()).collect()
    assert len(found) == len(rows) + len(odd)
    by_text = {x[0]: x[1] for x in rows}
    for r in found:
        if r.doc_id in by_text:
            assert r.base == P._written(plain_spans(by_text[r.doc_id]))
            assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))
    assert max(r.n_card for r in found) == 100_000
    assert P.find_private_data(docs.limit(0), P.learned_model()).count() == 0
    assert not P.learned_model("").decode(np.arange(1, 40), np.array([0, 39]))[0].size
