"""Words and word shingles of Arrow text columns as numpy arrays.

Texts are handled as their UTF-8 bytes, whole Arrow batches at a time: one
pass finds the word borders, one gives every word a 64-bit hash, and shingles
combine the hashes of neighbouring words.  A-Z are read as a-z.  Memory is a
small multiple of a slice of text (``SLICE_BYTES``) whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_LONG_WORD = 1 << 14
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _table(*allowed: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for low, high in allowed:
        out[low:high + 1] = True
    return out


#: Bytes of words that white space (tab to carriage return, and space) parts.
SPACED = ~_table((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = _table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_BYTE_VALUES = _EXACT_VALUES[_LOWER]
_BASE = 0xD1342543DE82EF95


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return out.cumprod(dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most`` bytes.

    Yields first row, end row, the run's bytes and its rows' borders in them.
    Nulls are empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(borders, borders[at] + most, "right")) - 1)
        yield at, end, data[borders[at]:borders[end]], borders[at:end + 1] - borders[at]
        at = end


def find_words(data: np.ndarray, borders: np.ndarray, kind: np.ndarray = SPACED
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's borders in the list of words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = borders[:-1][borders[:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & (~inside[1:] | first[1:])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, borders)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands; ``fold`` reads A-Z as a-z."""
    values = _BYTE_VALUES if fold else _EXACT_VALUES
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > _LONG_WORD)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        if end == at + 1 and ends[at] - base > _BLOCK:
            at = end
            continue
        part = values[data[base:ends[end - 1]]]
        part *= _POWERS[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        s = starts[at:end] - base
        out[at:end] = (sums[ends[at:end] - base] - sums[s]) * _INVERSES[s]
        at = end
    for i in long:
        word = data[starts[i]:ends[i]]
        out[i] = xxhash.xxh3_64_intdigest((_LOWER[word] if fold else word).tobytes())
    return mix(out)


def shingle(words: np.ndarray, borders: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, with the texts' borders.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(borders)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_borders = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(out_borders[-1]) - out_borders[text] + borders[text]
    if len(counts) and counts.min() >= size:
        length = None
    else:
        length = np.minimum(counts, size)[text]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        term = padded[at + j] * np.uint64((_STEP * (2 * j + 1) * (2 * j + 1)) & _MASK | 1)
        if length is not None:
            term[length <= j] = j
        out += term
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
    return mix(out), out_borders


def column_words(column: pa.Array, kind: np.ndarray = SPACED
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, word hashes and texts' borders for runs of a column's rows."""
    for first, end, data, borders in slices(column):
        starts, ends, of = find_words(data, borders, kind)
        yield first, end, hash_words(data, starts, ends), of
