"""Quality rules against plain counts over whole texts, and the verdict on made-up junk."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from fleetwatch.llm.fertility import judge, measure

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up for the test: repeated lines and windows, symbols, odd spaces, characters without a token.
TEXTS = [None, "", " \n\n ", "a", "one two three one two three one two", "same\nsame\nsame \n\n\nother\rsame\nsame",
         "\x0b<b>50 % & #1</b>\t$|*", "漢字 🙂‍↔️ ﬁ é é", "\nx\nx", "x\n", "x y x y x y\nx y x y", "no end\n" * 4000, "w" * 30_000]


def plain(text, model):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
              len(repeated))
    ids = Counter(i for w in words for i in model.encode(w))
    n = sum(ids.values())
    return counts, (counts[1] / n, sum(c for i, c in ids.items() if model.is_byte(i)) / n,
                    -sum(c / n * math.log2(c / n) for c in ids.values())) if n else (None,) * 3


def test_measures(spark):
    model = SentencePieceProcessor(model_file=VOCABULARY)
    rows = [(i, t, "kept", "old") for i, t in enumerate(TEXTS)] + [(None, TEXTS[4], None, None), (3, "a", "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(2)
    found = measure(docs, VOCABULARY).collect()
    assert len(found) == len(rows)
    for row in found:
        counts, measures = plain(TEXTS[4] if row.doc_id is None else TEXTS[row.doc_id], model)
        assert tuple(row)[2:7] == counts, row
        assert [None if m is None else pytest.approx(m, abs=1e-9) for m in measures] == list(tuple(row)[7:])


def test_verdicts(spark):
    def prose(i):
        common = "the of and to in is that for it was on are as with they at be this have from or by not but what all were".split()
        return " ".join(common[(i * 7 + j * j + j // 5) % len(common)] + "ly" * (j % 11 == i % 11) for j in range(120))

    # Random letters in place of words, made up for the test.
    letters = random.Random(0)
    noise = " ".join("".join(letters.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(120))
    foreign = " ".join("ᚠᚢᚦᚨᚱᚲ"[i % 5:] + str(i) for i in range(90))
    rows = [(i, "en", prose(i)) for i in range(60)] + [(100, "en", noise), (101, "en", foreign), (102, "en", "too short"),
                                                       (103, "en", None), (104, "en", "again and " * 60), (105, None, noise)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, bounds string")
    found = {r.doc_id: r for r in judge(docs, VOCABULARY).collect()}
    assert {i for i, r in found.items() if r.base_failed} == {i for i, r in found.items()
                                                              if r.n_words < 50 or 2 * r.n_repeat_words > r.n_words}
    assert {102, 103, 104} <= {i for i, r in found.items() if r.base_failed and not r.kept}
    assert not found[100].kept and not found[101].kept and found[101].byte_share > 0.5
    assert found[105].kept  # nothing to compare with in its group
    assert sum(found[i].kept for i in range(60)) >= 59
    assert judge(docs.limit(0), VOCABULARY).count() == 0
