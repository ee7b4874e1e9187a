"""Chat transcripts to canonical turns with a hidden Markov model.

A transcript is plain text in which speakers are marked in many ways, or not at
all.  Its lines are the steps of a hidden Markov model: the states say who
speaks and how far into the turn the line is, and what can be seen of a line is
its marker and a few features of its form.  The model is counted from labelled
lines, which also tell the names of speakers from other words before a colon.
The likeliest states (Viterbi) give the turns.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Lines of a turn that have states of their own, so that the model knows how long turns are; later lines share the last.
_DEPTH = 12
_STATES = len(ROLES) * _DEPTH
#: What may be a marker: a short name before a colon or angle bracket, or in brackets of some kind.
_MARKER = re.compile(r"\s*(?:#+\s*)?(?:[\[(<*|]{1,3}\s*([^\W\d_][\w .-]{0,23}?)\s*[\])>*|]{1,3}\s*:?|([^\W\d_][\w .-]{0,23}?)\s*[:>])(?=\s|$)\s*")
#: Names of speakers that a model knows at most, the most frequent ones.
MOST_NAMES = 1000
_LENGTHS = (1, 40, 80, 160)
_FORMS = (len(_LENGTHS) + 1) * 2 * 3


def _marker(line: str) -> tuple[str | None, str]:
    """The name in what may be a line's marker, and the text after it."""
    found = _MARKER.match(line)
    return ((found[1] or found[2]).lower(), line[found.end():]) if found else (None, line)


def see_lines(text: str | None, names: dict[str, int]) -> tuple[np.ndarray, list[str], list[str]]:
    """Of each line the number of its features, its text, and its text without the marker of a known speaker."""
    lines, rests, seen, before = (text or "").split("\n"), [], [], 0
    for line in lines:
        name, rest = _marker(line)
        number = names.get(name, 0)
        rest = rest if number else line
        size = len(rest.strip())
        form = (sum(size >= x for x in _LENGTHS) * 2 + rest.rstrip().endswith("?")) * 3 + before
        # The next line may follow text, a blank line, or a marker alone.
        before = 0 if size else 2 if number else 1
        seen.append(number * _FORMS + form)
        rests.append(rest)
    return np.array(seen, np.int64), lines, rests


class TurnModel:
    """Log probabilities of first states, state pairs, last states and features.

    State ``r * _DEPTH`` opens a turn of role r, the next ones go on with it.
    ``names`` numbers the known speakers' names from 1.  A line's marker and its
    form count as independent, so that rare pairs of them need no examples.
    A marker that was never seen with a role outweighs any order of turns.
    """

    def __init__(self, first: np.ndarray, turns: np.ndarray, last: np.ndarray, seen: np.ndarray, names: dict[str, int]):
        """Make a model of counts, with a little added to each so that nothing is impossible but the senseless."""
        share = lambda x, more: np.log((x + more) / (x + more).sum(axis=-1, keepdims=True))
        self.first, self.names = share(first, .5), names
        follows = share(np.column_stack([turns, last]), .1)
        self.turns, self.last = follows[:, :-1].copy(), follows[:, -1]
        seen = seen.reshape(len(ROLES), _DEPTH, -1, _FORMS).copy()
        seen[:, 1:] = seen[:, 1:].sum(axis=1, keepdims=True)  # lines after the first look alike, however far down
        seen = seen.reshape(_STATES, -1, _FORMS)
        self.seen = (share(seen.sum(axis=2), 1e-6)[:, :, None] + share(seen.sum(axis=1), .1)[:, None]).reshape(_STATES, -1)
        for state in range(_STATES):
            if state % _DEPTH:  # only a turn that is open goes on, line by line
                self.first[state] = -np.inf
                last = state % _DEPTH == _DEPTH - 1
                self.turns[[s for s in range(_STATES) if s != state - 1 and not (last and s == state)], state] = -np.inf

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Likeliest states of each sequence of line features, all sequences step by step."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        out = [np.zeros(len(s), np.int8) for s in sequences]
        if not len(lengths) or not lengths[0]:
            return out
        starts = np.concatenate([[0], lengths.cumsum()[:-1]])
        flat = np.concatenate([sequences[i] for i in order])
        live = [int(np.searchsorted(-lengths, -t, "left")) for t in range(lengths[0])]
        best = np.zeros((len(order), len(self.first)))
        best[:live[0]] = self.first + self.seen.T[flat[starts[:live[0]]]]
        back = []
        for t in range(1, lengths[0]):
            every = best[:live[t], :, None] + self.turns
            back.append(every.argmax(axis=1).astype(np.int8))
            best[:live[t]] = every.max(axis=1) + self.seen.T[flat[starts[:live[t]] + t]]
        state = (best + self.last).argmax(axis=1)
        states = np.zeros(len(flat), np.int8)
        for t in range(lengths[0] - 1, -1, -1):
            m = live[t]
            states[starts[:m] + t] = state[:m]
            if t:
                state[:m] = back[t - 1][np.arange(m), state[:m]]
        for i, a, n in zip(order, starts, lengths):
            out[i] = states[a:a + n]
        return out


def _speakers(labelled: DataFrame) -> dict[str, int]:
    """Numbers, from 1, of the names that stand for speakers more often than for part of what is said."""

    def emit(batches):
        for batch in batches:
            names, real = [], []
            for text, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                for line, rest in zip(lines, said if said is not None and len(said) == len(lines) else ()):
                    name, after = _marker(line)
                    if name is not None and rest is not None:
                        names.append(name)
                        real.append(1 if rest.strip() == after.strip() else -1)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(real, pa.int64())], names=["name", "n"])

    found = (labelled.select("text", "said").mapInArrow(emit, "name string, n long").groupBy("name").agg(F.sum("n").alias("n"))
             .where("n > 0").orderBy(F.desc("n"), "name").limit(MOST_NAMES).collect())
    return {row["name"]: i for i, row in enumerate(found, 1)}


def fit(labelled: DataFrame) -> TurnModel:
    """Count a model from transcripts (``text``) whose lines are labelled.

    ``states`` has a number per line, 2r where a turn of role r opens and
    2r + 1 where it goes on; ``said`` has the lines without speakers' markers.
    Executors count; the driver gets tables of fixed size.  Rows with a null,
    or with another number of states than lines, are left out.
    """
    names = _speakers(labelled)
    features = (len(names) + 1) * _FORMS

    def count(batches):
        first, last, turns = np.zeros(_STATES, np.int64), np.zeros(_STATES, np.int64), np.zeros((_STATES, _STATES), np.int64)
        seen = np.zeros((_STATES, features), np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text is None or states is None or None in states or len(states) != text.count("\n") + 1:
                    continue
                states, place = np.array(states), np.arange(len(states))
                opened = np.maximum.accumulate(np.where(states % 2 == 0, place, 0))
                states = states // 2 * _DEPTH + np.minimum(place - opened, _DEPTH - 1)
                first[states[0]] += 1
                last[states[-1]] += 1
                np.add.at(turns, (states[:-1], states[1:]), 1)
                np.add.at(seen, (states, see_lines(text, names)[0]), 1)
        flat = np.concatenate([first, last, turns.ravel(), seen.ravel()])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["at", "n"])

    sizes = [_STATES, _STATES, _STATES ** 2, _STATES * features]
    flat = np.zeros(sum(sizes))
    for row in labelled.select("text", "states").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        flat[row["at"]] = row.n
    first, last, turns, seen = np.split(flat, np.cumsum(sizes)[:-1])
    return TurnModel(first, turns.reshape(_STATES, _STATES), last, seen, names)


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``transcripts`` (with ``text``) with their ``turns`` (``role, text``) and ``chat``.

    ``chat`` renders the turns one after the other as <|role|>, the text, and
    <|end|>, each on lines of their own.  A line that opens a turn loses the
    marker of a known speaker, turns lose their outer blank lines, and all other
    text stays.  Null and blank texts have no turns and an empty chat.
    Columns ``turns`` and ``chat`` are replaced, all others kept.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    transcripts = transcripts.drop("turns", "chat")
    kept = F.struct(*transcripts.columns).alias("kept")

    def parse(batches):
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                seen = [see_lines(t, shared.value.names) for t in part.column(1).to_pylist()]
                turns = []
                for states, (_, lines, rests) in zip(shared.value.decode([s for s, *_ in seen]), seen):
                    found: list[tuple[str, list[str]]] = []
                    for state, line, after in zip(states.tolist(), lines, rests):
                        opens = state % _DEPTH == 0
                        if opens:
                            found.append((ROLES[state // _DEPTH], []))
                        found[-1][1].append(after if opens else line)
                    texts = [{"role": r, "text": "\n".join(x).strip()} for r, x in found]
                    turns.append([t for t in texts if t["text"]])
                chat = ["".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in x) for x in turns]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(turns, kind), pa.array(chat, pa.string())],
                                                 names=["kept", "turns", "chat"])

    chosen = transcripts.select(kept, F.col("text").cast("string").alias("text"))
    schema = f"kept {chosen.schema['kept'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, chat string"
    return chosen.mapInArrow(parse, schema).select("kept.*", "turns", "chat")
