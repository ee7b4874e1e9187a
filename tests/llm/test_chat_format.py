"""Transcript parsing: decoding against all state paths, and roles of made-up chats."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fleetwatch.llm.chat_format import _FORMS, _STATES, TurnModel, fit, parse_transcripts, see_lines

LABELLED = "id long, text string, states array<int>, said array<string>"
NAMES = [("System: ", "User: ", "Assistant: "), ("[sys] ", "[me] ", "[bot] ")]


def made_up_chats(n, seed):
    """Invented chats in two styles of markers, some turns without one; with roles, line states and lines without markers."""
    r = random.Random(seed)
    chats = []
    for i in range(n):
        lines, states, turns, said = [], [], [], []
        for t in range(r.randint(1, 9)):
            role = 0 if t == 0 and r.random() < .3 else 1 + t % 2
            text = [" ".join(r.choices(["so", "it", "was", "time", "10:30"], k=r.randint(2, 20))) for _ in range(r.randint(1, 3))]
            marked = r.random() < .95
            turns.append((("system", "user", "assistant")[role], "\n".join(text)))
            said += text
            lines += [(NAMES[i % 2][role] if marked else "") + text[0], *text[1:]]
            states += [2 * role] + [2 * role + 1] * (len(text) - 1)
        chats.append((i, "\n".join(lines), states, said, turns))
    return chats


def test_decoder_finds_the_likeliest_path():
    g = np.random.default_rng(3)
    see = 3 * _FORMS
    model = TurnModel(g.integers(0, 9, _STATES), g.integers(0, 9, (_STATES, _STATES)), g.integers(0, 9, _STATES),
                      g.integers(0, 9, (_STATES, see)), {"user": 1, "bot": 2})
    sequences = [g.integers(0, see, n) for n in (3, 0, 2, 3, 1)]
    for s, got in zip(sequences, model.decode(sequences)):
        value = lambda p: (model.first[p[0]] + sum(model.turns[a, b] for a, b in zip(p, p[1:])) + model.last[p[-1]]
                           + sum(model.seen[k, x] for k, x in zip(p, s))) if len(p) else 0
        assert value(tuple(got)) == pytest.approx(max(map(value, itertools.product(range(_STATES), repeat=len(s)))))


def test_roles_of_held_out_chats(spark):
    known = spark.createDataFrame([c[:4] for c in made_up_chats(300, 1)], LABELLED)
    chats = made_up_chats(100, 2)
    odd = [(900, None), (901, ""), (902, "\n \n"), (None, "User: hi"), (903, "User: a\n" * 5000)]
    rows = [(i, text, "x") for i, text, *_ in chats] + [(*o, "x") for o in odd]
    model = fit(known.union(known.limit(1).selectExpr("id", "text", "array(1)", "said")))
    got = parse_transcripts(spark.createDataFrame(rows, "id long, text string, chat string"), model)
    found = {r.id: r for r in got.collect()}
    assert got.columns == ["id", "text", "turns", "chat"] and len(found) == len(rows)
    right = sum([tuple(t) for t in found[i].turns] == turns for i, *_, turns in chats)
    assert right > 75
    assert all(found[i].turns == [] and found[i].chat == "" for i in (900, 901, 902))
    assert found[None].chat == "<|user|>\nhi\n<|end|>\n" and len(found[903].turns) == 5000
    assert {t.role for t in found[903].turns} == {"user"}
    assert parse_transcripts(spark.createDataFrame(rows, "id long, text string, chat string").limit(0), model).count() == 0


def test_words_before_a_colon_stay(spark):
    """Chats made up for the test, whose answers hold warnings and names that look like markers."""
    said = ["is it safe", "Warning: hot surface", "so wait", "User: is a word here", "fine"]
    text = "\n".join(["User: " + said[0], "Assistant: " + said[1], *said[2:4], "User: " + said[4]])
    chats = made_up_chats(300, 1) + [(1000 + i, text, [2, 4, 5, 5, 2], said, None) for i in range(30)]
    model = fit(spark.createDataFrame([c[:4] for c in chats], LABELLED))
    assert {"user", "assistant", "me", "bot"} <= set(model.names) and "warning" not in model.names
    rows = [(1, "User: is it hot\nAssistant: Warning: hot surface\nWarning: wet floor\nUser: thanks")]
    turns = parse_transcripts(spark.createDataFrame(rows, "id long, text string"), model).first().turns
    everything = "\n".join(t.text for t in turns)
    assert everything == "is it hot\nWarning: hot surface\nWarning: wet floor\nthanks"
    assert fit(spark.createDataFrame([], LABELLED)).names == {}


def test_markers():
    names = {"user": 1}
    for line in ["User: hi", "[user] hi", "<user> hi", "**user** hi", "### User: hi", "user> hi"]:
        seen, lines, rests = see_lines(line, names)
        assert seen[0] == see_lines("user: hi", names)[0][0] and lines == [line] and rests == ["hi"]
    for line in ["at 10:30 we go", "Warning: hi"]:
        assert see_lines(line, names)[2] == [line]
