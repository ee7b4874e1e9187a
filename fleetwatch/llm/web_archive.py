"""Web archives: WARC files with repeated payloads stored once, and their merged index.

Archives hold WARC 1.1 records, each compressed on its own, so that a record can
be read from its place in a file alone.  Tasks write and read them with Arrow,
in any storage that it can open (shared folders, S3, GCS, HDFS).  Reading
gives sorted runs of captures.  Key ranges of the runs meet in tasks, where a
loser tree merges them into capture histories ordered by URL key and time over
the whole archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import parse_qsl, urlencode, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.scratch import Scratch, sent_if_few, text_batches
from fleetwatch.sources.tables import table

#: Bytes after which a file, and within it a block that one task reads at once, is closed.
_FILE_BYTES, _BLOCK_BYTES = 1 << 30, 1 << 24
#: Compressed bytes that a task reads, and captures that one merges, about.
_READ_BYTES, _MERGED = 1 << 27, 250_000
#: Payloads from this size on are stored once.
LEAST_BYTES = 100
_CAPTURE = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, file string, offset long, length long")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write ``pages`` (``page_id, url, captured_at, html``) as WARC records into ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id holds the payload and the others are revisits of it.  Null
    html is an empty payload, a null url is left out, and pages with a null id
    always hold their payload.  Below ``folder``, ``blocks`` lists the parts of
    files that belong to the archive; what a failed task left isn't among them.
    """
    text_batches(pages.sparkSession)
    scratch = Scratch(pages.sparkSession, "payloads")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", html.alias("html"), F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).alias("size"))
    first = scratch.keep(
        pages.where(F.col("page_id").isNotNull() & (F.col("size") >= least_bytes)).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first")
    pages = pages.join(sent_if_few(first), "digest", "left")
    revisit = F.coalesce((F.col("first") != F.col("page_id")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    header = F.concat(
        F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.translate("url", "\r\n", "")), F.lit("")),
        F.coalesce(line("WARC-Date", F.col("captured_at")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))),
            line("X-Payload-Length", F.col("size")))).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), header)

    def write(batches):
        system, path = FileSystem.from_uri(folder)
        system.create_dir(f"{path}/records")
        out, blocks, name, start, at = None, [], "", 0, 0
        for batch in batches:
            for top, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None:
                    name, start, at = f"records/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                zipped = zlib.compressobj(wbits=31)
                record = zipped.compress((top + payload + "\r\n\r\n").encode()) + zipped.flush()
                out.write(record)
                at += len(record)
                if at - start >= _BLOCK_BYTES:
                    blocks.append((name, start, at - start))
                    start = at
                if at >= _FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
            if at > start:
                blocks.append((name, start, at - start))
        yield _batch(blocks, _BLOCKS)

    pages.select(head.alias("head"), F.when(revisit, "").otherwise(F.col("html")).alias("payload")).mapInArrow(
        write, "file string, offset long, length long").write.parquet(f"{folder}/blocks")


def url_key(url: str | None) -> str:
    """A sort key that puts captures of a page, its site and its domain side by side."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        query = urlencode(sorted(parse_qsl(parts.query, keep_blank_values=True)))
    except ValueError:
        return (url or "").strip().lower()
    return f"{host}){parts.path.lower().rstrip('/') or '/'}" + (f"?{query}" if query else "")


def _records(file: pa.NativeFile, offset: int, length: int) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Place, compressed length, headers and payload of each record in a part of a file."""
    file.seek(offset)
    end, rest = offset + length, b""
    while offset < end:
        unzip, parts, used = zlib.decompressobj(wbits=31), [], 0
        while not unzip.eof:
            rest = rest or file.read(1 << 16)
            if not rest:
                raise ValueError(f"record at {offset} is cut short")
            parts.append(unzip.decompress(rest))
            used += len(rest)
            rest = unzip.unused_data
        used -= len(rest)
        head, _, payload = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield offset, used, headers, payload[:int(headers["Content-Length"])]
        offset += used


def read_record(folder: str, file: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, from its row in the index."""
    system, path = FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{file}") as opened:
        return next(_records(opened, offset, length))[2:]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with its place, and ``run``: the number of the task that read it, whose rows are sorted."""

    def parse(batches):
        system, path = FileSystem.from_uri(folder)
        number = lambda x: int(x.strip("<>").rpartition(":")[2]) if x else None
        rows = []
        for name, start, part in (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))):
            with system.open_input_file(f"{path}/{name}") as opened:
                for offset, length, headers, payload in _records(opened, start, part):
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
                    if headers["WARC-Type"] == "revisit":
                        size = int(headers["X-Payload-Length"])
                    elif hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} of {name}")
                    rows.append((url_key(headers.get("WARC-Target-URI")), headers.get("WARC-Date"),
                                 number(headers.get("WARC-Record-ID")), headers["WARC-Type"],
                                 number(headers.get("WARC-Refers-To")), size, digest, name, offset, length))
        rows.sort(key=_order)
        run = TaskContext.get().partitionId()
        for a in range(0, len(rows), 5000):
            yield _batch([(*r, run) for r in rows[a:a + 5000]], _RUNS)

    blocks = spark.read.schema("file string, offset long, length long").parquet(f"{folder}/blocks")
    n, size = blocks.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(1, min(n, max(2 * spark.sparkContext.defaultParallelism, size // _READ_BYTES)))
    return blocks.repartition(tasks, "file", "offset").mapInArrow(parse, f"{_CAPTURE}, run int")


_BLOCKS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_CAPTURES = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), *_BLOCKS])
_RUNS = _CAPTURES.append(pa.field("run", pa.int32()))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _order(row: tuple) -> tuple:
    """Captures go by URL key, time and page, nulls first."""
    return row[0], row[1] or "", row[2] is not None, row[2] or 0


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    k = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [None if h is None else _order(h) for h in heads]
    beats = lambda a, b: keys[b] is None or keys[a] is not None and (keys[a], a) < (keys[b], b)
    losers = [0] * max(1, k)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if k > 1 else 0
    while k and keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = None if heads[winner] is None else _order(heads[winner])
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _rows(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, of which few at a time are Python objects."""
    for part in parts:
        for a in range(0, part.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in part.slice(a, 500).columns))


def merged_index(captures: DataFrame, scratch: Scratch) -> DataFrame:
    """All captures ordered by URL key, time and page id, with ``part`` and ``place`` in that order.

    Ranges of the whole order, not of URL keys alone, go to the tasks, so a
    page captured very often is spread too.  The runs are written first, and
    their size tells the number of ranges, so each task merges about as many
    captures however large the archive is.  Rows that repeat a page id are all
    listed.
    """

    def merge(batches):
        runs: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            run = batch.column(batch.num_columns - 1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    runs.setdefault(int(run[a]), []).append(batch.slice(a, b - a).select(_CAPTURES.names))
        part, place, out = TaskContext.get().partitionId(), 0, []
        schema = _CAPTURES.append(pa.field("part", pa.int32())).append(pa.field("place", pa.int64()))
        for row in merge_runs([_rows(parts) for parts in runs.values()]):
            out.append((*row, part, place))
            place += 1
            if len(out) == 5000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    captures = scratch.keep(captures, "runs")
    keys = "url_key", F.coalesce("captured_at", F.lit("")), "page_id"
    ranges = max(2 * captures.sparkSession.sparkContext.defaultParallelism, captures.count() // _MERGED)
    return (captures.repartitionByRange(ranges, *keys).sortWithinPartitions("run", *keys)
            .mapInArrow(merge, f"{_CAPTURE}, part int, place long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the merged index read from the archives.

    The table has no capture times; pages count as captured one second apart
    in the order of their ids.
    """
    scratch = Scratch(spark, "archive")
    folder = scratch.new_folder("warc")
    time = F.date_format(F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    write_archives(table(spark, data_dir, "pages").withColumn("captured_at", time), folder)
    return merged_index(read_archives(spark, folder), scratch).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "file", "offset", "length", "part", "place")
