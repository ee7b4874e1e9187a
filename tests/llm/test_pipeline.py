"""The corpus pipeline on small tables with planted cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Tables made up for the test; "vileword" stands for toxic language."""
    r = random.Random(8)
    text = lambda n: " ".join("".join(r.choices("abcdefg", k=r.randint(2, 6))) for _ in range(n))
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(i, text(30)) for i in range(5)]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        docs.append((i, text(60) + (" vileword" if toxic else ""), "en", f"s{i % 4}", 0))
        labels.append((i, 1, int(toxic)))
    docs += [(1000, docs[1][1], "en", "s1", 0), (1001, docs[2][1] + " extra", "en", "s2", 0),
             (1002, text(50) + " " + items[3][1], "en", "s3", 0), (1003, None, None, None, None),
             (1004, "", "en", None, 0), (None, text(40), "en", "s1", 0), (7, docs[7][1], "en", "s3", 0)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def test_each_stage_takes_effect(spark, made_up, tmp_path):
    folder, rows = made_up
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "token_files":
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(Counter(r.doc_id for r in docs.collect()))
    clean, single, uncontaminated, mixed, tokens = kept
    assert set(clean) == {r[0] for r in rows if "vileword" not in (r[1] or "")}
    assert set(clean) - set(single) == {1000, 1001} and max(single.values()) == 1
    assert set(single) - set(uncontaminated) == {1002}
    assert set(mixed) < set(uncontaminated) and max(mixed.values()) <= 3
    assert tokens == mixed


def test_empty_documents(spark, made_up, tmp_path):
    folder, _ = made_up
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.count() == 0


def test_run_returns_tokens(spark, made_up):
    got = corpus_pipeline.run(spark, made_up[0])
    assert got.where(F.size("tokens") != F.col("n_tokens")).count() == 0 and got.count() > 100
