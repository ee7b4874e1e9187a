"""Toxicity scores: held-out accuracy on words made up for the test, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetwatch.llm.toxicity import learned_scores

DOCS = "doc_id long, text string"


def made_up(n=1500, seed=1):
    r = random.Random(seed)
    common = ["".join(r.choices("abcdef", k=4)) for _ in range(300)]
    bad = ["".join(r.choices("xyz", k=5)) for _ in range(8)]
    rows, labels = [], []
    for i in range(n):
        toxic = r.random() < .15
        w = r.choices(common, k=r.choice([5, 40, 400]))
        for _ in range(3 * toxic):
            w[r.randrange(len(w))] = r.choice(bad).title() + ","
        rows.append((i, " ".join(w)))
        labels.append((i, int(toxic)))
    return rows, labels, bad


def test_held_out_documents_are_told_apart(spark):
    rows, labels, bad = made_up()
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = learned_scores(docs, known).where("crc32(cast(doc_id as string)) % 4 = 2").collect()
    truth = dict(labels)
    found = [r.score >= .3 for r in got]
    assert sum(truth[r.doc_id] == f for r, f in zip(got, found)) > .97 * len(got)
    assert sum(truth[r.doc_id] and f for r, f in zip(got, found)) > .9 * sum(truth[r.doc_id] for r in got)
    flipped = known.withColumn("toxic", F.when(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), 1 - F.col("toxic"))
                               .otherwise(F.col("toxic")))
    again = {r.doc_id: r.score for r in learned_scores(docs, flipped).collect()}
    assert all(again[r.doc_id] == r.score for r in got)


def test_odd_rows(spark):
    rows, labels, bad = made_up(400)
    odd = [(None, bad[0]), (5000, None), (5001, ""), (5002, "word " * 200_000 + " ".join(bad)), (3, "again")]
    docs = spark.createDataFrame([(*x, "s", None) for x in rows + odd], DOCS + ", label string, score double")
    known = spark.createDataFrame(labels + [(None, 1), (5001, None), (3, 0)], "doc_id long, toxic int")
    got = learned_scores(docs, known)
    assert got.columns == ["doc_id", "text", "label", "score"]
    scores = [r.score for r in got.collect()]
    assert len(scores) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores)
    assert learned_scores(docs.limit(0), known).count() == 0
    assert {r.score for r in learned_scores(docs, known.limit(0)).collect()} == {0.0}
