"""Personal data in texts: fixed patterns, and a sequence model that finds more.

The patterns give spans with checks (address parts, check digits, digit
counts).  A linear-chain conditional random field over word shapes learns from
a small table of labelled sentences what the words of such data and their
neighbours look like; its best labelling (Viterbi) adds spans in forms that the
patterns miss, such as spelled-out addresses and phone numbers without a
country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import words
from fleetwatch.llm.private_examples import LABELLED
from fleetwatch.llm.scratch import text_batches
from fleetwatch.sources.tables import table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all data that the patterns find, in this order; kinds are numbers of ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _FIRST_DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p) < 256 or int(p.lstrip("0")[:4] or 0) < 256 for p in m.groups())]
        for m in _CARD.finditer(text):
            digits = _DIGITS.sub("", m[0]) if len(m[0]) >= 12 else ""
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


_FIRST_DIGIT = re.compile("[0-9]")

# Word shapes: which classes of characters a word has, and about how many digits.
_CLASSES = np.full(256, 1 << 8, np.uint16)
for _bit, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "@", ".", "-", "+", "()[]")):
    _CLASSES[[ord(c) for c in _members]] = 1 << _bit
_CLASSES[0x80:] = 1
_DIGIT_STEPS = np.array([1, 4, 5, 9, 12, 16, 20])
_SHAPES = 512 * 8
_EDGE = 0  # no word has shape 0
#: Taken off the score of a label for word shapes that were never seen with it.
_NEVER = 50.0


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The shape number of each word."""
    if not len(starts):
        return np.zeros(0, np.int64)
    borders = np.stack([starts, ends], axis=1).ravel()
    borders = borders[:-1] if borders[-1] == len(data) else borders
    classes = np.bitwise_or.reduceat(_CLASSES[data], borders)[::2].astype(np.int64)
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39), dtype=np.int32)])
    return classes * 8 + np.searchsorted(_DIGIT_STEPS, digits[ends] - digits[starts], "right")


class ShapeModel:
    """A linear-chain CRF; label 0 is ordinary text, label k is ``KINDS[k - 1]``.

    A word's score for a label adds weights of its own shape and of its
    neighbours' shapes; ``turns`` has the scores of label pairs.
    """

    def __init__(self) -> None:
        self.labels = len(KINDS) + 1
        self.shapes = np.zeros((3, _SHAPES, self.labels))
        self.turns = np.zeros((self.labels, self.labels))

    def scores(self, near: np.ndarray) -> np.ndarray:
        """Label scores from the shapes of each word's predecessor, itself and its successor (last axis)."""
        return sum(self.shapes[i][near[..., i]] for i in range(3))

    def fit(self, near: np.ndarray, labels: np.ndarray, known: np.ndarray, rounds: int = 100, rate: float = 0.5,
            l2: float = 0.02) -> ShapeModel:
        """Learn by gradient steps on the likelihood of equally long padded rows; ``known`` marks real words."""
        n, length = labels.shape
        if not n:
            self.shapes[1, :, 0] = 1.0
            return self
        one, sure = np.eye(self.labels), known[..., None]
        squares = [np.full_like(self.shapes, 1e-6), np.full_like(self.turns, 1e-6)]
        truth = one[labels] * sure
        pairs_known = (known[:, 1:] & known[:, :-1])[..., None, None]
        seen = (one[labels[:, :-1]][..., None] * one[labels[:, 1:]][:, :, None, :] * pairs_known).sum((0, 1))
        where = [near[..., i][known] for i in range(3)]
        for _ in range(rounds):
            score = self.scores(near)
            word, turns = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.turns)
            forward, back = word / word.sum(axis=2, keepdims=True), np.ones_like(word)
            for t in range(1, length):
                step = (forward[:, t - 1] @ turns) * word[:, t]
                forward[:, t] = np.where(sure[:, t], step / step.sum(axis=1, keepdims=True), forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = (word[:, t + 1] * back[:, t + 1]) @ turns.T
                back[:, t] = np.where(sure[:, t + 1], step / step.sum(axis=1, keepdims=True), 1.0)
            single = forward * back
            wrong = (single / single.sum(axis=2, keepdims=True) * sure - truth)[known]
            pair = forward[:, :-1, :, None] * turns * (word * back)[:, 1:, None, :]
            pair = (pair / pair.sum(axis=(2, 3), keepdims=True) * pairs_known).sum((0, 1))
            gradients = [np.stack([np.stack([np.bincount(w, wrong[:, k], _SHAPES) for k in range(self.labels)], axis=1)
                                   for w in where]), pair - seen]
            for value, gradient, square in zip((self.shapes, self.turns), gradients, squares):
                gradient = gradient + l2 * value
                square += gradient ** 2
                value -= rate * gradient / np.sqrt(square)
        return self

    def decode(self, shapes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and labels of all words that the best labelling doesn't call ordinary.

        A word whose score for ordinary text leads by more than any choice of
        neighbours can make up for is ordinary in every best labelling.  Only
        runs of other words go through the Viterbi steps, all runs at once.
        """
        n = len(shapes)
        padded = np.concatenate([[_EDGE], shapes, [_EDGE]])
        near = np.stack([padded[:-2], padded[1:-1], padded[2:]], axis=1)
        cut = borders[(borders > 0) & (borders < n)]
        near[cut, 0] = near[cut - 1, 2] = _EDGE
        turns, open_ = self.turns, np.zeros(n, bool)
        for k in range(1, self.labels):
            gain = max(0.0, (turns[:, k] - turns[:, 0]).max()) + max(0.0, (turns[k] - turns[0]).max())
            lead = self.shapes[..., 0] - self.shapes[..., k]
            open_ |= lead[0][near[:, 0]] + lead[1][near[:, 1]] + lead[2][near[:, 2]] <= gain
        edge = np.zeros(n + 1, bool)
        edge[cut] = True
        first = np.flatnonzero(open_ & np.concatenate([[True], ~open_[:-1] | edge[1:-1]])) if n else np.zeros(0, int)
        last = np.flatnonzero(open_ & np.concatenate([~open_[1:] | edge[1:-1], [True]])) if n else np.zeros(0, int)
        at_edge = np.zeros(n + 1, bool)
        at_edge[borders] = True
        order = np.argsort(first - last, kind="stable")
        first, length = first[order], (last - first + 1)[order]
        labels = np.zeros(n, np.int64)
        if not len(first):
            return first, first
        live = np.searchsorted(-length, -np.arange(length[0]), "left").tolist()
        best = self.scores(near[first]) + np.where(at_edge[first][:, None], 0.0, turns[0])
        back, final = [], np.zeros((len(first), self.labels))
        final[:] = best
        for t in range(1, length[0]):
            m = live[t]
            every = final[:m, :, None] + turns
            back.append(every.argmax(axis=1).astype(np.int8))
            final[:m] = every.max(axis=1) + self.scores(near[first[:m] + t])
        end = first + length
        state = (final + np.where(at_edge[end][:, None], 0.0, turns[:, 0])).argmax(axis=1)
        for t in range(length[0] - 1, -1, -1):
            m = live[t]
            labels[first[:m] + t] = state[:m]
            if t:
                state[:m] = back[t - 1][np.arange(m), state[:m]]
        found = np.flatnonzero(labels)
        return found, labels[found]


_MARKED = re.compile(r"\{(\w+)\|([^}]*)\}")


def labelled_words(sentence: str) -> tuple[str, list[int], list[int]]:
    """A sentence without its {kind|text} marks, and the shapes and labels of its words."""
    plain, spans, at = "", [], 0
    for m in _MARKED.finditer(sentence):
        plain += sentence[at:m.start()]
        start = len(plain.encode())
        plain += m[2]
        spans.append((start, KINDS.index(m[1]) + 1, len(plain.encode())))
        at = m.end()
    plain += sentence[at:]
    data = np.frombuffer(plain.encode(), np.uint8)
    starts, ends, _ = words.find_words(data, np.array([0, len(data)]))
    labels = np.zeros(len(starts), np.int64)
    for start, label, end in spans:
        labels[(starts < end) & (ends > start)] = label
    return plain, word_shapes(data, starts, ends).tolist(), labels.tolist()


def fit(rows: list[tuple[list[int], list[int]]]) -> ShapeModel:
    """A model learned from labelled runs of word shapes."""
    length = max((len(s) for s, _ in rows), default=0)
    shapes = np.full((len(rows), length + 2), _EDGE)
    labels, known = np.zeros((len(rows), length), np.int64), np.zeros((len(rows), length), bool)
    for i, (s, l) in enumerate(rows):
        shapes[i, 1:len(s) + 1], labels[i, :len(s)], known[i, :len(s)] = s, l, True
    near = np.stack([shapes[:, :-2], shapes[:, 1:-1], shapes[:, 2:]], axis=2)
    model = ShapeModel().fit(near, labels, known, l2=0.005)
    # Data of a kind is made of words of known shapes only.
    never = np.ones((_SHAPES, model.labels), bool)
    never[near[..., 1][known], labels[known]] = False
    never[:, 0] = False
    model.shapes[1][never] -= _NEVER
    return model


_AT = re.compile(r"(?i)@|\bat\b")
_DOT = re.compile(r"(?i)\.[a-z]|\bdot\b")


def _can_be(kind: int, text: str) -> bool:
    """Whether a span that the model found has what data of its kind needs."""
    digits = _DIGITS.sub("", text)
    if KINDS[kind] == "email":
        at = _AT.search(text)
        return len(text) <= 320 and at is not None and at.start() > 0 and _DOT.search(text, at.end() + 1) is not None
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return KINDS[kind] == "phone" and 9 <= len(digits) <= 15


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private_data(docs: DataFrame, model: ShapeModel) -> DataFrame:
    """Personal data in each of ``docs`` (``doc_id, text``), null texts being empty.

    Returns the number of pattern spans of each kind, ``base`` (those spans)
    and ``spans`` (the model's too), written as kind:start:end in characters.
    The model's spans run over neighbouring words of a kind, without outer
    punctuation, and never overlap a pattern's.  They too need an at sign and a
    dot (maybe in words), a valid check digit, or 9 to 15 digits.  Repeated rows and null ids
    are kept, other columns ignored.
    """
    text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        for batch in batches:
            for first, end, data, borders in words.slices(batch.column(1)):
                starts, ends, of = words.find_words(data, borders)
                at, label = shared.value.decode(word_shapes(data, starts, ends), of)
                text_of = np.searchsorted(of, at, "right") - 1
                new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(label) != 0) | (np.diff(text_of) != 0)])) \
                    if len(at) else at
                more: dict[int, list] = {}
                for a, b in zip(new.tolist(), [*new[1:].tolist(), len(at)]):
                    more.setdefault(int(text_of[a]), []).append((int(starts[at[a]]), int(label[a]) - 1, int(ends[at[b - 1]])))
                raw, rows = data.tobytes(), []
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i, (a, b) in enumerate(zip(borders.tolist(), borders[1:].tolist())):
                    text = raw[a:b].decode()
                    base = pattern_spans(text)
                    added, begins, until = [], [s for s, *_ in base], [0, *accumulate((e for *_, e in base), max)]
                    for x, kind, y in more.get(i, ()):
                        x, y = int(letters[x] - letters[a]), int(letters[y] - letters[a])
                        while x < y and not (text[x].isalnum() or text[x] in "+("):
                            x += 1
                        while x < y and not text[y - 1].isalnum():
                            y -= 1
                        if x < y and until[bisect_left(begins, y)] <= x and _can_be(kind, text[x:y]):
                            added.append((x, kind, y))
                    counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                    rows.append((*counts, _written(base), _written(sorted(base + added))))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *(pa.array(c, pa.int64()) for c in columns[:4]),
                     *(pa.array(c, pa.string()) for c in columns[4:])],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string")


def learned_model(sentences: str = LABELLED) -> ShapeModel:
    """A model from labelled sentences, one on each line."""
    return fit([labelled_words(x)[1:] for x in sentences.strip().split("\n") if x])


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of pattern spans, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = find_private_data(docs, learned_model())
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
