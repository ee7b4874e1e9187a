"""Exact Jaccard join of documents on word shingles by T-occurrence search.

Two documents link when their sets of shingles overlap by ``percent`` of the
union or more.  The join finds every group of linked documents without
comparing all pairs:

1. Documents with equal sets form one class; its smallest id stands for it.
2. A document can only link when ``percent`` of its shingles occur elsewhere.
   Counting the shingles of a fixed part of the hash space settles that for
   nearly all documents, at the cost of one packed shuffle.
3. The others order their shingles by rarity.  Linked documents share one of
   their rarest shingles (the prefix), which gives the candidates.
4. ``occurrence_search`` checks candidates: inverted lists over a block of
   candidates, short lists merged with a heap, long ones probed by binary
   search (DivideSkip), documents with the required overlap kept.  First each
   document meets the smallest one of every prefix list; after that only
   pairs of different components are left to compare.

Nothing is capped or sampled: the result has every component whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import words
from fleetwatch.llm.graph import connected_components
from fleetwatch.llm.scratch import Scratch, sent_if_few, text_batches
from fleetwatch.sources.tables import table

#: The part of the hash space whose shingles decide whether a document can link.
_WITNESSES = 0.4
#: Shingles that one task counts at once, and candidates in a block.
_BUCKET, _BLOCK = 1_000_000, 256
#: Members from which a component is first looked at as a whole.
_LARGE = 16
#: Binary searches done at once.
_PROBES = 1_000_000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """First row, end row and the sorted distinct shingles of each text, for runs of rows."""
    for first, end, hashes, borders in words.column_words(column):
        made, cuts = words.shingle(hashes, borders, size)
        yield first, end, [np.unique(made[a:b]) for a, b in zip(cuts, cuts[1:])]


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set of shingles."""
    with np.errstate(over="ignore"):
        total = shingles.sum(dtype=np.uint64)
        other = words.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(total.astype(np.int64)), int(other.astype(np.int64))


def shingle_counts(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b``: the size of each document's shingle
    set, and a 128-bit name that documents with equal sets share."""

    def count(batches):
        for batch in batches:
            rows = [(len(s), *_digest(s)) for _, _, sets in _sets(batch.column(1), size) for s in sets]
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(numbers[:, i]) for i in range(3))],
                names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_shingles long, set_a long, set_b long")


def _lonely_counts(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """``set_a, lonely``: how many witness shingles of a set no other set has.

    Tasks pack their shingles by bucket into a few large rows, without repeats
    of sets they have seen, so the shuffle moves 12 bytes for a shingle.
    """
    limit = np.uint64(int(_WITNESSES * 2.0 ** 64))
    width = int(limit) // buckets + 1

    def packed(serial: int, names: list[int], parts: list[np.ndarray]):
        if not parts:
            return
        hashes = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(p) for p in parts])
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        source = (TaskContext.get().partitionId() << 32) + serial
        cuts = np.searchsorted(hashes, np.array([b * width for b in range(1, buckets)], np.uint64))
        rows = [(b, h, o) for b, (h, o) in enumerate(zip(np.split(hashes, cuts), np.split(owner, cuts))) if len(h)]
        ids = np.array(names, np.int64)
        for b, h, o in rows:
            used, o = np.unique(o, return_inverse=True)
            yield pa.RecordBatch.from_pylist(
                [{"bucket": b, "source": source, "hashes": h.tobytes(), "owners": o.astype(np.uint32).tobytes(),
                  "sets": ids[used].tobytes()}],
                pa.schema([("bucket", pa.int32()), ("source", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()),
                           ("sets", pa.binary())]))

    def emit(batches):
        serial, names, parts, held, seen = 0, [], [], 0, set()
        for batch in batches:
            for s in (s for _, _, sets in _sets(batch.column(0), size) for s in sets):
                name = _digest(s)[0]
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                s = s[:np.searchsorted(s, limit)]
                names.append(name)
                parts.append(s)
                held += len(s)
                if held > _BUCKET // 2:
                    yield from packed(serial, names, parts)
                    serial, names, parts, held = serial + 1, [], [], 0
        yield from packed(serial, names, parts)

    def lonely(table: pa.Table) -> pa.Table:
        hashes, sets, sizes = [], [], []
        for h, o, s in zip(*(table.column(c).to_pylist() for c in ("hashes", "owners", "sets"))):
            hashes.append(np.frombuffer(h, np.uint64))
            sets.append(np.frombuffer(s, np.int64)[np.frombuffer(o, np.uint32)])
            sizes.append(len(hashes[-1]))
        hashes, sets = np.concatenate(hashes), np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        hashes, ordered = hashes[order], sets[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        alone = np.minimum.reduceat(ordered, first) == np.maximum.reduceat(ordered, first)
        alone = np.sort(order[first[alone]])
        found = [np.unique(part, return_counts=True)
                 for part in np.split(sets[alone], np.searchsorted(alone, np.cumsum(sizes)[:-1]))]
        return pa.table({"source": table.column("source"), "sets": pa.array([x.tobytes() for x, _ in found], pa.binary()),
                         "counts": pa.array([n.tobytes() for _, n in found], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        sets, counts = (np.concatenate([np.frombuffer(x, np.int64) for x in table.column(c).to_pylist()])
                        for c in ("sets", "counts"))
        names, at = np.unique(sets, return_inverse=True)
        return pa.table({"set_a": names, "lonely": np.bincount(at, counts, len(names)).astype(np.int64)})

    blocks = docs.select("text").mapInArrow(
        emit, "bucket int, source long, hashes binary, owners binary, sets binary")
    return (blocks.groupBy("bucket").applyInArrow(lonely, "source long, sets binary, counts binary")
            .groupBy("source").applyInArrow(total, "set_a long, lonely long")
            .groupBy("set_a").agg(F.sum("lonely").alias("lonely")))


def required_overlap(a, b, percent: int):
    """Least number of common shingles that links sets of ``a`` and ``b`` shingles."""
    return -(-percent * (a + b) // (100 + percent))


def _divide_skip(query: np.ndarray, lists: np.ndarray, members: np.ndarray, n: int, needed: np.ndarray) -> np.ndarray:
    """Overlap of ``query`` with each of ``n`` documents, exact where it reaches ``needed``.

    ``lists`` holds the sorted shingles of all documents and ``members`` their
    documents, ascending within a shingle: the inverted lists end to end.
    """
    low, high = np.searchsorted(lists, query, "left"), np.searchsorted(lists, query, "right")
    filled = np.flatnonzero(high > low)
    filled = filled[np.argsort((high - low)[filled], kind="stable")]
    least = int(needed.min())
    n_long = min(len(filled), least - 1)
    short, long = filled[:len(filled) - n_long], filled[len(filled) - n_long:]
    counts = np.zeros(n, np.int64)
    merged = np.fromiter(heapq.merge(*(members[low[i]:high[i]].tolist() for i in short)), np.int64)
    if not len(merged):
        return counts
    found, times = np.unique(merged, return_counts=True)
    keep = times + n_long >= needed[found]
    found, times = found[keep], times[keep]
    counts[found] = times
    if n_long:
        postings = np.concatenate([members[low[i]:high[i]] + k * n for k, i in enumerate(long)])
        starts = np.arange(n_long)[:, None] * n
        for some in np.array_split(found, 1 + len(found) * n_long // _PROBES):
            wanted = starts + some
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            counts[some] += (postings[at] == wanted).sum(axis=0)
    return counts


def occurrence_search(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b`` of those candidate ``pairs`` whose sets overlap by ``percent``.

    ``sets`` has ``doc, n, shingles``: the size of each set, and those of its
    shingles that other sets have too.  A query ``a`` with many candidates
    meets them in blocks of about 256, so no task holds more than a block.
    """
    pairs = scratch.keep(pairs, "candidates")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    blocks = scratch.keep(blocks, "blocks")
    block = F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block")
    candidates = pairs.join(blocks, "a").select("a", block, F.col("b").alias("doc"), F.lit(False).alias("asks"))
    queries = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"),
                            F.col("a").alias("doc"), F.lit(True).alias("asks"))

    found = scratch.keep(_searched(candidates.unionByName(queries), sets, percent), "links")
    scratch.drop(pairs, blocks)
    return found


def _searched(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the asking and the other documents (``doc, asks``) of each block (``a, block``)."""

    def search(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("asks"))
        empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if asks.all() or not asks.any():
            return empty
        docs, sizes = table.column("doc").to_numpy(), table.column("n").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        cuts, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        others = np.flatnonzero(~asks)
        parts = [values[cuts[i]:cuts[i + 1]] for i in others]
        lists = np.concatenate(parts)
        members = np.repeat(np.arange(len(others)), [len(p) for p in parts])
        order = np.argsort(lists, kind="stable")
        lists, members = lists[order], members[order]
        links = [(np.zeros(0, np.int64),) * 2]
        for q in np.flatnonzero(asks):
            needed = required_overlap(sizes[q], sizes[others], percent)
            overlap = _divide_skip(np.sort(values[cuts[q]:cuts[q + 1]]), lists, members, len(others), needed)
            linked = others[overlap >= needed]
            links.append((np.full(len(linked), docs[q]), docs[linked]))
        a, b = map(np.concatenate, zip(*links))
        return pa.table({"a": a, "b": b})

    return rows.join(sets, "doc").groupBy("a", "block").applyInArrow(search, "a long, b long")


def _component_search(asks: DataFrame, known: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b``: links of documents ``x`` with the members of components ``c``.

    Members stand in blocks of about 256, and up to about 1024 documents ask a
    block at once, so rows grow with members and documents, not with their product.
    """
    members = known.select(F.col("component").alias("a"), F.col("node").alias("doc"))
    sizes = asks.groupBy(F.col("c").alias("a")).agg(F.ceil(F.count("*") / (4 * _BLOCK)).cast("int").alias("turns")) \
        .join(members.groupBy("a").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("parts")), "a")
    sizes = scratch.keep(sizes, "sizes")
    part = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = (F.col("t") * F.col("parts") + F.col("p")).alias("block")
    rows = members.join(sizes, "a").select("a", "parts", "doc", part("doc", "parts").alias("p"), every("turns").alias("t")) \
        .select("a", block, "doc", F.lit(False).alias("asks"))
    rows = rows.unionByName(
        asks.select(F.col("c").alias("a"), F.col("x").alias("doc")).join(sizes, "a")
        .select("a", "parts", "doc", part("doc", "turns").alias("t"), every("parts").alias("p"))
        .select("a", block, "doc", F.lit(True).alias("asks")))
    found = scratch.keep(_searched(rows, sets, percent), "far")
    scratch.drop(sizes)
    return found


def _ordered_sets(docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """``doc, n, shingles, prefix`` of each distinct set: shared shingles from the rarest on, and how
    many of them lead to every partner; without documents that can't have any."""

    def emit(batches):
        for batch in batches:
            for _, _, sets in _sets(batch.column(0), size):
                names = np.array([_digest(s)[0] for s in sets], np.int64)
                cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.diff(cuts).astype(np.int64)),
                     pa.ListArray.from_arrays(cuts, np.concatenate(sets).view(np.int64))],
                    names=["doc", "n", "shingles"])

    full = scratch.keep(docs.select("text").mapInArrow(emit, "doc long, n long, shingles array<long>")
                        .where("n > 0").dropDuplicates(["doc"]), "sets")
    each = full.select("doc", "n", F.explode("shingles").alias("w"))
    shared = scratch.keep(each.groupBy("w").agg(F.count("*").alias("df")).where("df > 1"), "frequencies")
    ordered = (each.join(shared, "w").groupBy("doc", "n")
               .agg(F.array_sort(F.collect_list(F.struct("df", "w"))).alias("s"))
               .select("doc", "n", F.col("s.w").alias("shingles"),
                       (F.size("s") - F.expr(f"n - {100 - percent} * n div 100") + 1).cast("int").alias("prefix"))
               .where("prefix > 0"))
    ordered = scratch.keep(ordered, "ordered")
    scratch.drop(full, shared)
    return ordered


def _reachable(left: DataFrame, every: DataFrame, fits: Column, sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """``x, c``: documents and large components that may have a link.

    A document needs ``percent`` of its shingles in one member, so also in all
    members together.  This spares comparing it with each of them.
    """
    spread = every.where("large").groupBy("w", "component").agg(F.max("rest").alias("rest"), F.min("n").alias("n"))
    pairs = left.join(spread.alias("r"), (F.col("l.w") == F.col("r.w")) & fits) \
        .select(F.col("l.doc").alias("doc"), F.col("r.component").alias("c")).distinct()
    members = known.join(every.where("large").select("component").distinct(), "component", "left_semi")
    vocabulary = sets.join(members.withColumnRenamed("node", "doc"), "doc") \
        .select(F.col("component").alias("c"), F.explode("shingles").alias("w")).distinct()
    return (pairs.join(sets, "doc").select("doc", "c", "n", F.explode("shingles").alias("w"))
            .join(vocabulary, ["c", "w"]).groupBy("doc", "c", "n").agg(F.count("*").alias("found"))
            .where(f"100 * found >= {percent} * n").select(F.col("doc").alias("x"), "c"))


def _links(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b``: links that connect every component of the similar sets."""
    prefix = sets.select("doc", "n", F.posexplode(F.slice("shingles", F.lit(1), F.col("prefix"))).alias("at", "w"),
                         (F.col("n") - F.size("shingles")).alias("alone"))
    # Shingles from this one on, itself included: no later start can give a larger overlap.
    prefix = scratch.keep(prefix.select("w", "doc", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("rest")), "prefix")
    lists = scratch.keep(prefix.groupBy("w").agg(F.min("doc").alias("a"), F.count("*").alias("c"))
                         .where("c > 1").drop("c"), "lists")
    first = (prefix.join(lists, "w").where("doc <> a").select("a", F.col("doc").alias("b")).distinct())
    links = occurrence_search(first, sets.select("doc", "n", "shingles"), percent, scratch)
    known = scratch.keep(connected_components(links, scratch), "components")

    placed = scratch.keep(
        prefix.join(lists.select("w"), "w", "left_semi").join(known.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc")), "placed")
    # Lists with several components; each pair has an end outside the largest one.
    mixed = (placed.groupBy("w", "component").agg(F.count("*").alias("c"))
             .groupBy("w").agg(F.max_by("component", F.struct("c", "component")).alias("main"), F.count("*").alias("k"))
             .where("k > 1").drop("k"))
    mixed = scratch.keep(mixed, "mixed")
    large = known.groupBy("component").agg(F.count("*").alias("c")).where(f"c >= {_LARGE}").select("component", F.lit(True).alias("large"))
    every = scratch.keep(placed.join(mixed, "w").join(large, "component", "left"), "every")
    left, right = every.where("component <> main").alias("l"), every.alias("r")
    fits = (F.col("l.component") != F.col("r.component")) & (F.least("l.rest", "r.rest") >= F.expr(
        f"({percent} * (l.n + r.n) + {99 + percent}) div {100 + percent}"))
    small = left.join(right.where("large is null"), (F.col("l.w") == F.col("r.w")) & fits)
    reach = scratch.keep(_reachable(left, every, fits, sets, known, percent), "reach")
    rest = small.select(F.least("l.doc", "r.doc").alias("a"), F.greatest("l.doc", "r.doc").alias("b")).distinct()
    more = occurrence_search(rest, sets.select("doc", "n", "shingles"), percent, scratch)
    far = _component_search(reach, known, sets.select("doc", "n", "shingles"), percent, scratch)
    result = scratch.keep(known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more).unionByName(far), "all")
    scratch.drop(prefix, lists, links, known, placed, mixed, every, reach, more, far)
    return result


def similar_documents(docs: DataFrame, scratch: Scratch, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``n_shingles`` counts a text's distinct runs of ``size`` lower-cased words;
    a text of fewer words has one run, an empty or null text none.  The
    component is the smallest ``doc_id`` that links lead to.  Texts without
    words, and rows with a null id, are linked with nothing (the latter have a
    null component).  Rows that repeat an id are kept, each with its own count;
    other columns of ``docs`` are ignored.
    """
    text_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = scratch.keep(shingle_counts(docs, size), "counts")
    classes = scratch.keep(
        counts.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id")), "classes")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    lonely = _lonely_counts(docs, size, 1 + int(total * _WITNESSES) // _BUCKET)
    able = scratch.keep(
        classes.join(lonely, "set_a", "left")
        .where(f"coalesce(lonely, 0) <= {100 - percent} * n_shingles div 100").select("doc_id").distinct(), "able")
    sets = _ordered_sets(docs.join(sent_if_few(able), "doc_id", "left_semi"), size, percent, scratch)
    groups = scratch.keep(connected_components(_links(sets, percent, scratch), scratch)
                          .withColumnRenamed("node", "set_a"), "groups")
    named = classes.join(groups, "set_a", "left").withColumn("component", F.coalesce("component", "set_a"))
    named = scratch.keep(named, "named")
    smallest = scratch.keep(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    named = scratch.keep(named.join(smallest, "component").drop("doc_id", "component"), "components")
    return (counts.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_first_copies(docs: DataFrame, scratch: Scratch, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that link, over others or not, to one with a smaller ``doc_id``.

    Rows that repeat both id and text count once.  Of different texts with one
    id the first keeps its place, the others come after all documents.  Rows
    without words or with a null id stay.
    """
    again = scratch.keep(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                         .where("n > 1").select("doc_id"), "repeated")
    named = docs.withColumn("_name", F.col("doc_id").cast("long"))
    if not again.isEmpty():
        again = sent_if_few(again)
        last = docs.agg(F.max(F.col("doc_id").cast("long"))).first()[0]
        texts = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
        texts = scratch.keep(texts.withColumn("_name", F.monotonically_increasing_id() + F.lit(last + 1)), "texts")
        first = texts.groupBy("doc_id").agg(F.min(F.struct("text", "_name"))["_name"].alias("_name")).select("_name", F.lit(True).alias("_first"))
        texts = texts.join(first, "_name", "left").withColumn(
            "_name", F.when(F.col("_first"), F.col("doc_id").cast("long")).otherwise(F.col("_name")))
        named = named.join(again, "doc_id", "left_anti").select(named.columns).unionByName(texts.select(named.columns))
    groups = similar_documents(named.select(F.col("_name").alias("doc_id"), "text"), scratch, size, percent)
    goes = scratch.keep(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_name")), "copies")
    return named.join(sent_if_few(goes), "_name", "left_anti").select(docs.columns)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-copies among all documents: five words, 80 % overlap."""
    return similar_documents(table(spark, data_dir, "documents"), Scratch(spark, "jaccard"))
