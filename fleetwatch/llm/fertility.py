"""Quality rules: how well a public vocabulary fits a text, beside plain counts of words and lines.

A vocabulary learned from ordinary text splits ordinary text into few, long and
varied tokens.  Keyboard noise, tables of symbols and text in a wrong encoding
need more tokens for as many characters, and bytes where the vocabulary has no
character.  Endless repetition uses few different tokens.  What is ordinary
differs by language, so bands are learned for each one.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm import words
from fleetwatch.llm.scratch import Scratch, sent_if_few, text_batches
from fleetwatch.llm.token_files import _Encoder
from fleetwatch.sources.tables import table

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Words of the windows whose repetition counts.
_WINDOW = 3
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Least distance of each measure's bounds from its quartiles.
_MARGINS = (0.1, 0.1, 0.5)
_loaded: dict[int, _Pieces] = {}


class _Pieces(_Encoder):
    """Encodes words with a vocabulary that falls back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model, self.end_id, self.by_word = SentencePieceProcessor(model_proto=model), -1, True
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.forget()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        return np.fromiter(map(len, found), np.int64), np.array([i for ids in found for i in ids], np.int32)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more, and whether each occurrence is a later one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros((2, len(keys)), bool)
    out[0, order[1:]] = out[1, order[1:]] = same
    out[0, order[:-1]] |= same
    return out


def _counts(data: np.ndarray, borders: np.ndarray, starts: np.ndarray, ends: np.ndarray, of: np.ndarray,
            hashes: np.ndarray) -> list[np.ndarray]:
    """The ``_COUNTS`` of a run of texts."""
    texts = len(borders) - 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0 != 0x80) & words.SPACED[data])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    # Lines end at line ends and at the ends of texts.
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, borders]))
    lines = words.hash_words(data, cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10), fold=False)
    text = np.searchsorted(borders, cuts[:-1], "right") - 1
    worded = np.searchsorted(starts, cuts[1:]) > np.searchsorted(starts, cuts[:-1])
    later = _repeated(words.mix(lines + text.astype(np.uint64))[worded])[1]
    # A word counts once, however many repeated windows hold it.
    owner = np.repeat(np.arange(texts), np.diff(of))
    at = np.flatnonzero(owner[_WINDOW - 1:] == owner[:1 - _WINDOW]) if len(owner) >= _WINDOW else np.zeros(0, np.int64)
    key = owner[at].astype(np.uint64)
    for i in range(_WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i]
    again, hit = at[_repeated(key)[0]], np.zeros(len(owner), bool)
    for i in range(_WINDOW):
        hit[again + i] = True
    return [np.diff(of), np.diff(chars[borders]), np.diff(symbols[borders]),
            np.bincount(text[worded][later], minlength=texts), np.bincount(owner[hit], minlength=texts)]


def _fit(encoder: _Pieces, data: np.ndarray, borders: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
    """The ``_MEASURES`` of a run of texts; not a number for those without words."""
    cuts, ids = encoder.run(data, borders)
    texts = len(chars)
    owner = np.repeat(np.arange(texts), np.diff(cuts))
    owner, ids = owner[ids >= 0], ids[ids >= 0]
    n = np.bincount(owner, minlength=texts)
    pairs, count = np.unique(owner * len(encoder.is_byte) + ids, return_counts=True)
    spread = np.bincount(pairs // len(encoder.is_byte), count * np.log2(count), minlength=texts)
    with np.errstate(divide="ignore", invalid="ignore"):
        return [chars / n, np.bincount(owner[encoder.is_byte[ids]], minlength=texts) / n, np.log2(n) - spread / n]


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with counts and token measures in place of ``text``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in runs of three that occur twice or more.  With the
    SentencePiece model in the file ``vocabulary``, which encodes word by word:
    ``chars_per_token``; ``byte_share``, the share of tokens that stand for a single
    byte; ``token_entropy`` in bits.  These three are null for texts without words,
    null texts too.  All rows are kept; columns with these names are replaced.
    """
    text_batches(docs.sparkSession)
    with open(vocabulary, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c not in ("text", *_COUNTS, *_MEASURES)]
    docs = docs.select(F.col("text").cast("string"), *others)

    def count(batches):
        key = hash(shared.value)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = _Pieces(shared.value)
        for batch in batches:
            for a, b, data, borders in words.slices(batch.column(0)):
                starts, ends, of = words.find_words(data, borders)
                counts = _counts(data, borders, starts, ends, of, words.hash_words(data, starts, ends, fold=False))
                measures = _fit(_loaded[key], data, borders, counts[1])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in range(1, batch.num_columns)),
                     *(pa.array(c.astype(np.int64)) for c in counts), *(pa.array(m, from_pandas=True) for m in measures)],
                    names=[*others, *_COUNTS, *_MEASURES])

    return docs.mapInArrow(count, StructType([*docs.select(*others).schema, *StructType.fromDDL(
        ", ".join([f"{c} long" for c in _COUNTS] + [f"{m} double" for m in _MEASURES]))]))


def learned_bands(measured: DataFrame, by: str, width: float) -> DataFrame:
    """``group, bounds``: per value of ``by``, lowest and highest ordinary value of every token measure.

    The bounds lie ``width`` times the distance between the quartiles outside them,
    and ``_MARGINS`` at least.  Rows with equal measures, as copies have, count once.
    Values are rounded to thousandths, so a group's quartiles need a bounded table.
    """
    rounded = [F.round(m, 3).alias(m) for m in _MEASURES]
    once = measured.select(F.col(by).alias("group"), *rounded).distinct()
    quartiles = once.groupBy("group").agg(*(F.percentile(m, F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in _MEASURES))
    bounds = []
    for m, margin in zip(_MEASURES, _MARGINS):
        a, b = F.col(m)[0], F.col(m)[1]
        gap = F.greatest((b - a) * width, F.lit(margin))
        bounds.append(F.struct((a - gap).alias("low"), (b + gap).alias("high")).alias(m))
    return quartiles.select("group", F.struct(*bounds).alias("bounds"))


def judge(docs: DataFrame, vocabulary: str, by: str = "lang", width: float = 3.0, fewest: int = 50,
          repeated: int = 50) -> DataFrame:
    """:func:`measure` with ``base_failed`` and ``kept``.

    Texts fail the base rules with fewer than ``fewest`` words, or if more than
    ``repeated`` percent of them are repeated.  The others give the bands of their
    language or script, in column ``by`` (null is a group of its own), and are kept
    if all their token measures lie within them.  Columns with these names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "fertility")
    measured = measure(docs.drop(*({"base_failed", "kept"} - {by})), vocabulary)
    failed = (F.col("n_words") < fewest) | (100 * F.col("n_repeat_words") > repeated * F.col("n_words"))
    measured = scratch.keep(measured.withColumn("base_failed", failed), "measures")
    bands = sent_if_few(scratch.keep(learned_bands(measured.where("not base_failed"), by, width), "bands"))
    ordinary = F.lit(True)
    for m in _MEASURES:
        ordinary &= measured[m].between(bands["bounds"][m]["low"], bands["bounds"][m]["high"])
    return measured.join(bands, measured[by].eqNullSafe(bands["group"]), "left").select(
        *(measured[c] for c in measured.columns), F.when(measured["base_failed"], False).otherwise(ordinary).alias("kept"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
