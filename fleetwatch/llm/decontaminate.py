"""Finding benchmark passages in documents by a prefix-filtered join.

An item's windows are its runs of 13 words, or the whole item if it is
shorter.  A window can only occur in a document that has every shingle of the
window, so its rarest shingle in the corpus is enough to join on.  Positions
then say where the window would have to start and whether it fits into the
document, and a comparison word by word decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm import words
from fleetwatch.llm.scratch import Scratch, text_batches
from fleetwatch.sources.tables import table

#: Words in a shingle that windows are joined on.
_SHINGLE = 3
#: Bytes of item texts that are sent to the executors at once; more go in rounds.
ITEM_BYTES = 16 << 20

_RESULT = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the run of ``size`` words that starts at each word, across text borders."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size):
        out = words.mix(out + hashes[j:len(hashes) - size + 1 + j] + np.uint64(size))
    return out


class _Lookup:
    """Finds which values of an array are among the keys, and where."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64((1 << 20) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.maybe[values & np.uint64((1 << 20) - 1)])
        key = np.searchsorted(self.keys, values[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == values[at]
        return at[same], key[same]


class _Windows:
    """All distinct windows of a set of items, by length in words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.names = [name for name, _ in items]
        hashes, borders = [], [0]
        for _, _, h, b in words.column_words(pa.array([t for _, t in items], pa.string()), words.ALPHANUMERIC):
            hashes.append(h)
            borders += (b[1:] + borders[-1]).tolist()
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        item, start, length = [], [], []
        for i, (a, b) in enumerate(zip(borders, borders[1:])):
            n = min(size, b - a)
            for s in range(a, b - n + 1) if n else ():
                item.append(i)
                start.append(s)
                length.append(n)
        self.item, self.start, self.length = (np.array(x, np.int64) for x in (item, start, length))

    def shingles(self) -> dict[int, list[np.ndarray]]:
        """By shingle size: window numbers, and the shingles of each window in a row."""
        out = {}
        for length in np.unique(self.length):
            size = min(_SHINGLE, int(length))
            of = np.flatnonzero(self.length == length)
            made = _shingles(self.words, size)
            out.setdefault(size, []).append((of, made[self.start[of][:, None] + np.arange(length - size + 1)]))
        return out


def _frequencies(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the shingles occurs in all documents."""
    lookups = docs.sparkSession.sparkContext.broadcast({size: _Lookup(k) for size, k in keys.items()})

    def count(batches):
        totals = {size: np.zeros(len(x.keys), np.int64) for size, x in lookups.value.items()}
        for batch in batches:
            for _, _, hashes, _ in words.column_words(batch.column(0), words.ALPHANUMERIC):
                for size, lookup in lookups.value.items():
                    totals[size] += np.bincount(lookup.find(_shingles(hashes, size))[1], minlength=len(lookup.keys))
        for size, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), size)), pa.array(at), pa.array(n[at])], names=["size", "at", "n"])

    out = {size: np.zeros(len(x.keys), np.int64) for size, x in lookups.value.items()}
    counted = docs.select("text").mapInArrow(count, "size long, at long, n long")
    for row in counted.groupBy("size", "at").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.size][row["at"]] = row.n
    return out


def _search(docs: DataFrame, items: list[tuple[str, str]], size: int, carried: list[str]) -> DataFrame:
    """Hit words and items of each document for one round of items."""
    windows = _Windows(items, size)
    groups = windows.shingles()
    keys = {g: np.unique(np.concatenate([s.ravel() for _, s in parts])) for g, parts in groups.items()}
    seen = _frequencies(docs, keys) if keys else {}
    joins = {}
    for g, parts in groups.items():
        key, window, offset = [], [], []
        for of, made in parts:
            rarest = seen[g][np.searchsorted(keys[g], made)].argmin(axis=1)
            key.append(made[np.arange(len(of)), rarest])
            window.append(of)
            offset.append(rarest)
        key, window, offset = map(np.concatenate, (key, window, offset))
        order = np.argsort(key, kind="stable")
        lookup = _Lookup(key)
        joins[g] = lookup, np.searchsorted(key[order], lookup.keys, "left"), \
            np.searchsorted(key[order], lookup.keys, "right"), window[order], offset[order]
    shared = docs.sparkSession.sparkContext.broadcast((windows, joins))
    docs = docs.select(*carried, F.col("text").alias("searched"))
    schema = StructType([*docs.schema[:-1], *StructType.fromDDL(_RESULT)])

    def search(batches):
        windows, joins = shared.value
        spans_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for first, end, hashes, borders in words.column_words(batch.column(len(carried)), words.ALPHANUMERIC):
                starts, found = [], []
                for g, (lookup, low, high, window, offset) in joins.items():
                    at, key = lookup.find(_shingles(hashes, g))
                    times = high[key] - low[key]
                    row = np.arange(times.sum()) - np.repeat(times.cumsum() - times - low[key], times)
                    at, w = np.repeat(at, times), window[row]
                    start = at - offset[row]
                    text = np.searchsorted(borders, at, "right") - 1
                    fits = (start >= borders[text]) & (start + windows.length[w] <= borders[text + 1])
                    start, w = start[fits], w[fits]
                    for j in range(size):
                        inside = j < windows.length[w]
                        same = ~inside
                        same[inside] = hashes[start[inside] + j] == windows.words[windows.start[w[inside]] + j]
                        start, w = start[same], w[same]
                    starts.append(start)
                    found.append(w)
                start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
                w = np.concatenate(found) if found else np.zeros(0, np.int64)
                edge = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + windows.length[w], -1)
                hit = np.concatenate([[False], edge.cumsum()[:-1] > 0, [False]])
                cut = borders[(borders > 0) & (borders < len(hashes))]
                turn = hit[1:] != hit[:-1]
                opens, closes = turn & hit[1:], turn & hit[:-1]
                both = cut[hit[cut] & hit[cut + 1]]
                opens[both] = closes[both] = True
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                of = np.searchsorted(borders, opens, "right") - 1
                text = np.searchsorted(borders, start, "right") - 1
                items = [set() for _ in range(end - first)]
                for t, i in set(zip(text.tolist(), windows.item[w].tolist())):
                    if windows.names[i] is not None:
                        items[t].add(windows.names[i])
                cuts = np.searchsorted(of, np.arange(end - first + 1)).astype(np.int32)
                values = pa.StructArray.from_arrays(
                    [pa.array(opens - borders[of]), pa.array(closes - borders[of])], fields=list(spans_type))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, end - first) for c in range(len(carried))),
                     pa.array(np.diff(borders)), pa.ListArray.from_arrays(cuts, values),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=[*carried, "n_words", "spans", "items"])

    return docs.mapInArrow(search, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, carried: tuple[str, ...] = ("doc_id",), size: int = 13,
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Which words of each document lie in passages of ``benchmark``.

    Returns a row for each of ``docs``: its ``carried`` columns, its number of words,
    the spans of hit words (numbered from 0, end exclusive, merged where they
    touch or overlap) and the sorted ids of items with a window in it.  Null
    texts have no words, items without words or with a null id name nothing,
    and repeated rows each have their result.  The items' texts are sent to
    the executors ``item_bytes`` at a time; with more of them, every round
    goes over the documents again and the rounds' hits are joined.
    """
    text_batches(docs.sparkSession)
    carried = list(carried)
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("t")) \
        .where("t is not null")
    total = benchmark.agg(F.sum(F.octet_length("t") + 64)).first()[0] or 0
    if total <= item_bytes:
        return _search(docs, [tuple(r) for r in benchmark.collect()], size, carried)
    rounds = -(-total // (item_bytes // 2))
    scratch = Scratch(docs.sparkSession, "benchmark")
    docs = scratch.keep(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), *carried).alias("of"), "text"),
                        "documents")
    parts = []
    for k in range(rounds):
        some = benchmark.where(F.pmod(F.xxhash64("id", "t"), F.lit(rounds)) == k).collect()
        part = _search(docs, [tuple(r) for r in some], size, ["of"])
        parts.append(scratch.keep(part if k == 0 else part.where("size(spans) > 0"), "round"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)

    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]), F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return (every.groupBy("of", "n_words")
            .agg(merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .select(*(F.col("of")[c].alias(c) for c in carried), "n_words", "spans", "items"))


def contaminated() -> Column:
    """Whether a twentieth or more of a row of :func:`benchmark_hits` is hit."""
    return (F.size("spans") > 0) & (20 * _hit_words() >= F.col("n_words"))


def _hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination(hits: DataFrame) -> DataFrame:
    """Totals of :func:`benchmark_hits` for each document."""
    return hits.select(
        "doc_id", "n_words", _hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, in windows of 13 words."""
    return contamination(benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")))
