"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams.

The model learns with FTRL-proximal: every coordinate has its own learning
rate, and L1 keeps all weights at zero that the labels don't call for.  The
result is a small sparse vector that any executor can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetwatch.llm import words
from fleetwatch.llm.scratch import text_batches
from fleetwatch.sources.tables import table

#: Hashed features: words, pairs of neighbours, and pairs with one word between.
FEATURES = 1 << 20
#: Labelled documents that the model learns from at most, and bytes of their texts.
MOST_LABELLED, MOST_BYTES = 12_000, 48 << 20


def _features(hashes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every n-gram of a run of texts."""
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    owners, found = [text], [hashes]
    for step in (1, 2):
        inside = text[step:] == text[:-step]
        owners.append(text[:-step][inside])
        found.append(words.mix(hashes[:-step] * np.uint64(2 * step + 1) + hashes[step:])[inside])
    return np.concatenate(owners), (np.concatenate(found) % np.uint64(FEATURES - 1)).astype(np.int32) + 1


def _ftrl(labels: np.ndarray, examples: list[np.ndarray], rounds: int, alpha: float, beta: float,
          l1: float, l2: float) -> np.ndarray:
    """Weights after ``rounds`` passes over the examples, each a set of features that are 1."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1 * (i > 0), 0.0,
                        -(z[i] - np.sign(z[i]) * l1 * (i > 0)) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(labels)):
            i = examples[k]
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            root = np.sqrt(n[i])
            n[i] += gradient * gradient
            z[i] += gradient - (np.sqrt(n[i]) - root) / alpha * w
    return weights(np.arange(FEATURES))


def fit(labelled: DataFrame, rounds: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0,
        l2: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights, learned from ``text, label`` rows.

    Executors turn texts into features, and one task learns from the rows in a
    fixed random order.  So ``labelled`` must be bounded; :func:`bounded_sample`
    makes it so.  Null labels are left out; without rows there are no weights.
    """

    text_batches(labelled.sparkSession)

    def featurise(batches):
        for batch in batches:
            for first, end, hashes, borders in words.column_words(batch.column(0), words.ALPHANUMERIC):
                text, feature = _features(hashes, borders)
                both = np.unique(text.astype(np.int64) * FEATURES + feature)
                cuts = np.searchsorted(both, np.arange(end - first + 1) * FEATURES)
                used = (both % FEATURES).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, end - first),
                     pa.array([b"\0\0\0\0" + used[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["label", "features"])

    def learn(batches):
        labels, examples = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            examples += [np.frombuffer(x, np.int32) for x in batch.column(1).to_pylist()]
        if labels:
            w = _ftrl(np.array(labels), examples, rounds, alpha, beta, l1, l2)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["feature", "weight"])

    rows = (labelled.where("label is not null").select(F.col("text").cast("string"), F.col("label").cast("int"))
            .mapInArrow(featurise, "label int, features binary")
            .repartition(1).sortWithinPartitions(F.xxhash64("features"), "label")
            .mapInArrow(learn, "feature long, weight double").collect())
    return np.array([r.feature for r in rows], np.int64), np.array([r.weight for r in rows])


def bounded_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents and ``most_bytes`` of text, by a fixed random order."""
    key = F.xxhash64(F.col("doc_id"), F.lit(7))
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(key, "doc_id").limit(most))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    size = F.octet_length(F.coalesce("text", F.lit("")))
    sizes = found.select(size.alias("s")).agg(F.sum("s")).first()[0] or 0
    share = min(1.0, most_bytes / max(1, sizes))
    return found.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(10_000)) < int(share * 10_000)).select("text", "label")


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Append ``score`` (0 to 1) to ``docs``, from its whole ``text``.

    Texts without words, null ones too, get what the model says of no words
    at all.  A model without weights gives 0.  A column ``score`` is replaced.
    """
    feature, weight = model
    shared = docs.sparkSession.sparkContext.broadcast((feature, weight))
    text_batches(docs.sparkSession)
    docs = docs.drop("score")
    place = docs.columns.index("text")
    tables = {}

    def give(batches):
        feature, weight = shared.value
        if "w" not in tables:
            tables["w"] = np.zeros(FEATURES, np.float32)
            tables["w"][feature] = weight
        w = tables["w"]
        for batch in batches:
            sums = np.full(batch.num_rows, w[0], np.float64)
            for first, end, hashes, borders in words.column_words(batch.column(place), words.ALPHANUMERIC):
                text, found = _features(hashes, borders)
                used = np.flatnonzero(w[found])
                both = np.unique(text[used].astype(np.int64) * FEATURES + found[used])
                sums[first:end] += np.bincount(both // FEATURES, w[both % FEATURES], minlength=end - first)
            result = 1 / (1 + np.exp(-np.clip(sums, -35, 35))) if len(feature) else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(give, StructType([*docs.schema, StructField("score", DoubleType())]))


def learned_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a model learned from those ``labels`` (``doc_id, toxic``) that aren't held out.

    Held out are documents with crc32(id) mod 4 = 2; their labels are never read.
    """
    known = labels.where("crc32(cast(doc_id as string)) % 4 <> 2").select("doc_id", F.col("toxic").alias("label"))
    return score(docs, fit(bounded_sample(docs, known)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.3 or more counts as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = learned_scores(docs, table(spark, data_dir, "labels"))
    return scored.select("doc_id", F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)").alias("held_out"),
                         "score", F.expr("cast(score >= 0.3 as int)").alias("predicted"))
