"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before it kept, as a written
table, and hands on what it keeps; the last one returns the corpus as token
ids.  ``run`` applies all of them to the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import decontaminate, jaccard, mixing, token_files, toxicity
from fleetwatch.llm.scratch import Scratch
from fleetwatch.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more."""
    scored = toxicity.learned_scores(docs.withColumnRenamed("score", "_score"), table(spark, sf_dir, "labels"))
    return scored.where("score < 0.3").drop("score").withColumnRenamed("_score", "score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return jaccard.keep_first_copies(docs, Scratch(spark, "copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    hits = decontaminate.benchmark_hits(
        docs.select(F.struct(*docs.columns).alias("document"), "text"), table(spark, sf_dir, "benchmark"), ("document",))
    return hits.where(~decontaminate.contaminated()).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source to its share of words, repeating small sources."""
    return mixing.draw(docs, mixing.word_count(F.col("text")))


def to_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and return their rows."""
    folder = Scratch(spark, "corpus").new_folder("tokens")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                  end_id=2, by_word=True, extra=("lang", "source"))
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token rows of the corpus made from ``documents``."""
    docs, scratch = table(spark, sf_dir, "documents"), Scratch(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
