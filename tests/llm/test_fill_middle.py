"""Fill-in-middle documents against a plain rearrangement of whole texts, and exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest

from fleetwatch.llm.fill_middle import digests, fill_middle, rearranged_texts


def plain(doc_id, text, rate, suffix_first):
    """Form, output, prefix and middle of one document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(lines), "plain", text, None, None
    spm = h4 % 100 < suffix_first
    return (len(lines), "spm" if spm else "psm", f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}", len(p), len(m))


# Texts made up for the test: markers, carriage returns, rare line ends, long lines and long texts.
TEXTS = [None, "", "\n", "one line", "a\nb\n\nc", "a<P>b\nc", "<M>", "é\r\n漢字 x\n🙂", "x" * 5000, "é🙂\n" * 3000, "<", "P>\n<S"] + \
        ["".join(f"line {i} of {n}\n" for i in range(n)) for n in range(1, 40)]


@pytest.mark.parametrize("rate, suffix_first, most", [(100, 50, 1 << 16), (60, 0, 7), (0, 50, 100)])
def test_texts_and_digests(spark, rate, suffix_first, most):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one line"), (3, "other text"), (4, TEXTS[4]), (4, TEXTS[4])]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, piece string").repartition(3)
    pieces = fill_middle(docs, 7, rate, suffix_first, most=most)
    key = lambda r: tuple(map(str, r))
    want = [(i, *plain(i, t, rate, suffix_first), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    texts = rearranged_texts(pieces).collect()
    assert sorted(map(tuple, texts), key=key) == sorted([(i, form, out) for i, _, form, out, *_ in want], key=key)
    want = [(i, n, form, p, m, hashlib.sha256(out.encode()).hexdigest(), old) for i, n, form, out, p, m, old in want]
    assert sorted(map(tuple, digests(pieces).collect()), key=key) == sorted(want, key=key)
    assert max(len(r.piece.encode()) for r in pieces.collect()) <= most + 3


def test_null_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, None)], "doc_id long, text string")
    restored = {r.restored_sha256 for r in digests(fill_middle(docs, 7)).collect()}
    assert restored == {hashlib.sha256(t).hexdigest() for t in (b"a\nb\n", b"")}
    assert digests(fill_middle(docs.limit(0), 7)).count() == 0
