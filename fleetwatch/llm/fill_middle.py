"""Documents rearranged so that a model learns to fill in their middle.

A document's lines are cut at two places into prefix, middle and suffix, and the
middle moves to the end.  Marks say which part follows.  The parts travel as
pieces of whole lines (of characters, where a line is very long), keyed by
document and place in the output.  One shuffle brings a document's pieces
together and sorts them, so tasks read documents piece by piece and never hold a
whole one.  Sorting the same pieces by their old places restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.scratch import text_batches
from fleetwatch.sources.tables import table

#: Marks before the prefix, the middle and the suffix.
MARKS = ("<P>", "<M>", "<S>")
#: Bytes of a piece at most.
PIECE = 1 << 16
#: Rows and bytes that tasks hand on at once.
_ROWS, _BYTES = 1000, 4 << 20
_PIECES = "doc_id long, version long, n long, form string, place long, piece string"


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches; strings count towards their size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if len(held) >= _ROWS or size >= _BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


def _cut(text: bytes, a: int, b: int, most: int) -> Iterator[bytes]:
    """Cut ``text[a:b]`` into pieces: after a line end where one is near enough, else between characters."""
    while b - a > most:
        end = text.rfind(b"\n", a, a + most) + 1
        if not end:
            end = a + most
            while text[end] & 0xC0 == 0x80:
                end -= 1
        yield text[a:end]
        a = end
    yield text[a:b]


def _arrange(doc_id: int | None, text: bytes, seed: int, rate: int, suffix_first: int, marks: tuple[str, ...],
             most: int) -> Iterator[tuple[int, str, int, bytes]]:
    """Number of lines, form, place and content of a document's pieces, in the output's order."""
    n = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
    h = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(h[i:i + 4], "big") for i in (0, 4, 8, 12))
    named = [m.encode() for m in marks]
    if not text or h3 % 100 >= rate or any(m in text for m in named):
        yield from ((n, "plain", i, piece) for i, piece in enumerate(_cut(text, 0, len(text), most)))
        return
    ends = np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1, [len(text)]])
    one, two = (int(ends[x]) for x in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = (named[0], 0, one), (named[1], one, two), (named[2], two, len(text))
    form, order = ("spm", (suffix, prefix, middle)) if h4 % 100 < suffix_first else ("psm", (prefix, suffix, middle))
    place = 0
    for mark, a, b in order:
        for piece in _cut(text, a, b, most):
            yield n, form, place, mark + piece
            mark, place = b"", place + 1


def fill_middle(docs: DataFrame, seed: int, rate: int = 100, suffix_first: int = 50, marks: tuple[str, ...] = MARKS,
                most: int = PIECE) -> DataFrame:
    """Rearranged ``docs`` (``doc_id, text``) as pieces, sorted within partitions.

    ``rate`` is the percentage of documents to rearrange and ``suffix_first`` that
    of them which begin with the suffix (form "spm", otherwise "psm").  The others,
    empty and null texts, and texts that hold one of the ``marks`` keep their order
    (form "plain").  The choice depends on ``seed`` and the document's id alone.

    Gives ``doc_id``; ``version``, a hash of the text that tells rows with one id
    apart; ``n``, the number of lines; ``form``; ``place``; and ``piece``.  All pieces
    of a document are in one partition, by place.  Equal rows give equal pieces,
    which the functions below count.  Other columns of ``docs`` are left out.
    """
    text_batches(docs.sparkSession)
    schema = _schema(doc_id=pa.int64(), version=pa.int64(), n=pa.int64(), form=pa.string(), place=pa.int64(),
                     piece=pa.string())

    def cut(batches):
        for batch in batches:
            columns = batch.columns
            yield from _batches(((doc_id.as_py(), version.as_py(), n, form, place, piece)
                                 for doc_id, version, text in zip(*columns)
                                 for n, form, place, piece in _arrange(doc_id.as_py(), text.as_py(), seed, rate,
                                                                       suffix_first, marks, most)), schema)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))
            .mapInArrow(cut, _PIECES).repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "place"))


def _documents(batches: Iterable[pa.RecordBatch], n_key: int) -> Iterator[tuple[tuple, Iterator[tuple[tuple, int]]]]:
    """Documents' keys and their sorted pieces, each with the number of its copies."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, pieces in groupby(rows, lambda row: row[:2]):
        yield key, ((next(same), 1 + sum(1 for _ in same)) for _, same in groupby(pieces, lambda row: row[:n_key]))


def rearranged_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id, form, text``: whole output texts, one row for each row that :func:`fill_middle` was given."""
    schema = _schema(doc_id=pa.int64(), form=pa.string(), text=pa.string())

    def join(batches):
        def texts():
            for (doc_id, _), rows in _documents(batches, 3):
                rows = list(rows)
                yield from [(doc_id, rows[0][0][3], "".join(row[4] for row, _ in rows))] * rows[0][1]

        yield from _batches(texts(), schema)

    return pieces.select("doc_id", "version", "place", "form", "piece").mapInArrow(join, "doc_id long, form string, text string")


def digests(pieces: DataFrame, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Checksums of the output texts and of the texts restored from them, without holding whole texts.

    Gives ``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``; lengths are null for the form "plain".  A first pass reads
    the output, and finds its parts by their marks.  A sort by part brings back the
    old order for the second pass.
    """
    old = _schema(doc_id=pa.int64(), version=pa.int64(), part=pa.int64(), place=pa.int64(), n=pa.int64(), form=pa.string(),
                  copies=pa.int64(), piece=pa.string())
    result = _schema(doc_id=pa.int64(), n=pa.int64(), form=pa.string(), prefix_chars=pa.int64(), middle_chars=pa.int64(),
                     output_sha256=pa.string(), restored_sha256=pa.string())

    def read(batches):
        def parts():
            for key, rows in _documents(batches, 3):
                output, part = hashlib.sha256(), 0
                for (_, _, place, n, form, piece), copies in rows:
                    output.update(piece.encode())
                    if form != "plain" and piece.startswith(marks):
                        part = next(i for i, mark in enumerate(marks) if piece.startswith(mark))
                        piece = piece[len(marks[part]):]
                    yield *key, part, place, n, form, copies, piece
                yield *key, len(marks), place, n, form, copies, output.hexdigest()

        yield from _batches(parts(), old)

    def restore(batches):
        def documents():
            for (doc_id, _), rows in _documents(batches, 4):
                restored, chars = hashlib.sha256(), [0] * len(marks)
                for (_, _, part, _, n, form, copies, piece), _ in rows:
                    if part < len(marks):
                        restored.update(piece.encode())
                        chars[part] += len(piece)
                sizes = (None, None) if form == "plain" else chars[:2]
                yield from [(doc_id, n, form, *sizes, piece, restored.hexdigest())] * copies

        yield from _batches(documents(), result)

    return (pieces.select("doc_id", "version", "place", "n", "form", "piece")
            .mapInArrow(read, "doc_id long, version long, part long, place long, n long, form string, copies long, piece string")
            .sortWithinPartitions("doc_id", "version", "part", "place")
            .mapInArrow(restore, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                 "output_sha256 string, restored_sha256 string"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document, and check that each can be restored from its output."""
    return digests(fill_middle(table(spark, data_dir, "documents"), seed=7))
