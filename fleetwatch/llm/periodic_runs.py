"""Passages in which the same words come round again and again.

A run is a stretch of words that repeats with its smallest period q (words q
apart are the same) for at least four periods and six words, and that no
neighbouring word extends.  Runs are found by internal pattern matching: blocks
of 4, 8, 16, ... words, starting at every half block, look for their next
occurrence within one block's length.  Inside a run a block of one period or
more recurs exactly every q words, so its occurrences form a progression whose
step is the period.  The occurrences of a block are an interval of the suffix
array, and the next one after a place is the interval's range successor, which
a wavelet matrix over the suffix array gives for many blocks at once.

The suffix array holds only words whose next three words also recur with them in
the same text; no other place can begin a block that occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm import words
from fleetwatch.llm.scratch import text_batches

#: Words of the shortest blocks, and of the shortest run.
_BLOCK, SHORTEST = 4, 6
#: Periods that a run holds at least.
PERIODS = 4


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and sizes of the stretches of equal values in sorted keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


def _suffixes(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The suffix array, and the blocks to search: place, interval in the suffix array, and length.

    Blocks double in length; those that occur once in their text leave the
    search, because no longer block at their place occurs twice either.
    """
    n = len(hashes)
    at = np.flatnonzero(text[_BLOCK - 1:] == text[:n - _BLOCK + 1]) if n >= _BLOCK else np.zeros(0, np.int64)
    key = text[at].astype(np.uint64)
    for i in range(_BLOCK):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i]
    order = np.argsort(key)
    at, key = at[order], key[order]
    first, size = _groups(key)
    at, size = at[np.repeat(size > 1, size)], size[size > 1]
    suffixes, slot = at.copy(), np.arange(len(at))
    low = np.repeat(size.cumsum() - size, size)
    high = low + np.repeat(size, size)
    name, blocks, length = np.full(n, -1, np.int64), [], _BLOCK
    while len(at):
        asks = at % (length // 2) == 0
        blocks.append((at[asks], low[asks], high[asks], np.full(asks.sum(), length)))
        name[at] = low
        after = np.minimum(at + length, n - 1)
        second = np.where((at + length < n) & (text[after] == text[at]), name[after], -1)
        name[at] = -1
        key = (low << 32) | (second + 1)
        order = np.argsort(key)
        at, key, second = at[order], key[order], second[order]
        suffixes[slot] = at
        first, size = _groups(key)
        good = (size > 1) & (second[first] >= 0)
        kept = np.repeat(good, size)
        low = np.repeat(slot[first[good]], size[good])
        high = low + np.repeat(size[good], size[good])
        at, slot, length = at[kept], slot[kept], 2 * length
    return suffixes, blocks


def _levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """The wavelet matrix of a permutation, one level at a time: bit, zeros before each place, all zeros."""
    for bit in range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1):
        ones = (values >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        yield bit, zeros, int(zeros[-1])
        values = np.concatenate([values[~ones], values[ones]])


def _successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low:high]`` above ``than``, for many ranges; -1 where there is none."""
    a, b, smaller = low, high, np.zeros(len(low), np.int64)
    for bit, zeros, total in _levels(values):
        a0, b0, one = zeros[a], zeros[b], than >> bit & 1 == 1
        smaller += np.where(one, b0 - a0, 0)
        a, b = np.where(one, total + a - a0, a0), np.where(one, total + b - b0, b0)
    rank = smaller + (b - a)  # than itself may be in its range
    exists = rank < high - low
    a, b, rank, found = low[exists], high[exists], rank[exists], np.zeros(exists.sum(), np.int64)
    for bit, zeros, total in _levels(values):
        a0, b0 = zeros[a], zeros[b]
        one = rank >= b0 - a0
        rank = rank - np.where(one, b0 - a0, 0)
        found |= one.astype(np.int64) << bit
        a, b = np.where(one, total + a - a0, a0), np.where(one, total + b - b0, b0)
    out = np.full(len(low), -1, np.int64)
    out[exists] = found
    return out


def _reach(hashes: np.ndarray, at: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on equal those from ``other`` on, going by ``step``, within ``room`` words."""
    out, left, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(left):
        ahead = out[left, None] + np.arange(width)
        inside = ahead < room[left, None]
        ahead = np.where(inside, ahead, 0) * step
        first, second = np.where(inside, at[left, None] + ahead, 0), np.where(inside, other[left, None] + ahead, 0)
        same = inside & (hashes[first] == hashes[second])
        whole = same.all(1)
        out[left] += np.where(whole, width, same.argmin(1))
        left, width = left[whole], min(2 * width, 1024)
    return out


def find_runs(hashes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs in texts of hashed words, by start and period.

    ``borders`` are the texts' places in the list of words; runs stay within a text.
    """
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    suffixes, blocks = _suffixes(hashes, text)
    if not blocks:
        return (np.zeros(0, np.int64),) * 3
    places = np.sort(suffixes)
    at, low, high, length = (np.concatenate(x) for x in zip(*blocks))
    after = _successors(np.searchsorted(places, suffixes), low, high, np.searchsorted(places, at))
    period = np.where(after >= 0, places[after] - at, 0)
    # Shorter periods belong to shorter blocks.
    good = (period > 0) & (period <= length) & ((2 * period > length) | (length == _BLOCK))
    at, period, length = at[good], period[good], length[good]
    order = np.lexsort((at, period))
    at, period, length = at[order], period[order], length[order]
    # Blocks with one period that overlap by it or more lie in the same run.
    joined = (period[1:] == period[:-1]) & (at[1:] - at[:-1] <= length[1:])
    first = np.flatnonzero(np.concatenate([[True], ~joined])) if len(at) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    start, period, end = at[first], period[first], at[last] + length[last] + period[last]
    begin, stop = borders[text[start]], borders[text[start] + 1]
    end = end + _reach(hashes, end, end - period, stop - end, 1)
    start = start - _reach(hashes, start - 1, start - 1 + period, start - begin, -1)
    long = end - start >= np.maximum(SHORTEST, PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of: np.ndarray, dropped: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Texts' bytes without the dropped words, one space between the others, and the texts' borders."""
    kept = np.flatnonzero(~dropped)
    of = np.searchsorted(kept, of)
    starts, ends = starts[kept], ends[kept]
    spaced = np.ones(len(kept), np.int64)
    last = of[1:][np.diff(of) > 0] - 1
    spaced[last] = 0
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[ends + spaced] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:len(data)].astype(bool)
    out = np.where(words.SPACED[data], data, np.uint8(0x20))[inside]
    sizes = np.concatenate([[0], np.cumsum(ends - starts + spaced)])
    return out, sizes[of]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` lists each run's ``start`` (a word's number, from 0), ``length`` and
    ``period`` in words, by start and period.  ``collapsed`` holds the words, with
    one space between them, of which every run keeps only its first period.  Null
    and empty texts have no runs and an empty ``collapsed``.  All rows are kept,
    repeated ones too; columns named ``runs`` or ``collapsed`` are replaced.  Words
    are parted by spaces, tabs and line ends, and differ by case.  Memory grows
    with the longest text, not with the number of rows.
    """
    text_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    docs = docs.select(F.col("text").cast("string"), *others)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for batch in batches:
            for a, b, data, borders in words.slices(batch.column(0)):
                starts, ends, of = words.find_words(data, borders)
                start, end, period = find_runs(words.hash_words(data, starts, ends, fold=False), of)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.subtract.at(change, end, 1)
                left, cuts = _without(data, starts, ends, of, np.cumsum(change)[:-1] > 0)
                first = np.searchsorted(start, of)
                text = np.repeat(np.arange(b - a), np.diff(first))
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - of[text]), pa.array(end - start), pa.array(period)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in range(1, batch.num_columns)),
                     pa.ListArray.from_arrays(first.astype(np.int32), runs),
                     pa.StringArray.from_buffers(b - a, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(left))],
                    names=[*others, "runs", "collapsed"])

    schema = StructType([*docs.select(*others).schema, *StructType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")])
    return docs.mapInArrow(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: its id, number of runs, the run with most periods, and checksums.

    Among runs with equally many periods the first start counts, then the
    shortest period.  Without a run its four columns are null.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-(r["length"] / r["period"])).alias("less"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
