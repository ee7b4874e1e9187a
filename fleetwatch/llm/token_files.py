"""Token ids of documents as Parquet files made for training.

A row holds one document: its id, its place in the corpus, its length, other
columns of the caller's choice and its token ids as a list.  Files follow the
order of document ids, and so do the rows in them.  Row groups and pages are
small enough, with page indexes, for readers to fetch single documents, or the
lengths alone, without touching the rest.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm import words
from fleetwatch.llm.scratch import Scratch, text_batches
from fleetwatch.sources.tables import table

#: Words whose ids a Python worker remembers at most.
_REMEMBERED = 1_500_000
_loaded: dict[int, _Encoder] = {}


def parquet_options(encoding: str = "dictionary", codec: str = "zstd", row_group: int = 16 << 20,
                    page: int = 256 << 10, page_rows: int = 1000) -> dict[str, str]:
    """Writer options of the file format; page indexes are always written.

    ``encoding`` is that of the token ids: "dictionary", best where a corpus
    uses few of the ids, or "delta" (binary packed differences).
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    return {"compression": codec, "parquet.block.size": str(row_group), "parquet.page.size": str(page),
            "parquet.page.row.count.limit": str(page_rows), "parquet.dictionary.page.size": str(1 << 20),
            "parquet.writer.version": "v1" if encoding == "dictionary" else "v2",
            "parquet.enable.dictionary": str(encoding == "dictionary").lower()}


class _Encoder:
    """Encodes runs of texts, each closed by ``end_id``."""

    def __init__(self, tokenizer: str, end_id: int, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task uses its own core
        from tokenizers import Tokenizer
        self.tokenizer, self.end_id, self.by_word = Tokenizer.from_str(tokenizer), end_id, by_word
        self.forget()

    def forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64), np.fromiter(chain.from_iterable(found), np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode words and remember their ids by the words' hashes."""
        text = data.tobytes()
        n, ids = self._encode([text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        place, at = np.searchsorted(self.keys, keys), len(self.first) - 1 + np.arange(len(keys))
        self.keys, self.at = np.insert(self.keys, place, keys), np.insert(self.at, place, at)
        self.first = np.concatenate([self.first, self.first[-1] + n.cumsum()])
        self.ids = np.concatenate([self.ids, ids])

    def run(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Borders of the texts' ids, and all ids."""
        if self.by_word:
            starts, ends, of = words.find_words(data, borders)
            keys, where, word = np.unique(words.hash_words(data, starts, ends, fold=False),
                                          return_index=True, return_inverse=True)
            if len(self.keys) + len(keys) > _REMEMBERED:
                self.forget()
            at = np.searchsorted(self.keys, keys)
            new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys)
            if len(new):
                self._learn(data, starts[where[new]], ends[where[new]], keys[new])
            row = self.at[np.searchsorted(self.keys, keys)][word]
            first, n, ids = self.first[row], self.first[row + 1] - self.first[row], self.ids
        else:
            text = data.tobytes()
            n, ids = self._encode([text[a:b].decode() for a, b in zip(borders.tolist(), borders[1:].tolist())])
            first, of = n.cumsum() - n, np.arange(len(borders))
        totals = np.concatenate([[0], n.cumsum()])
        cuts = totals[of] + np.arange(len(of))
        out = np.full(totals[-1] + len(of) - 1, self.end_id, np.int32)
        free = np.ones(len(out), bool)
        free[cuts[1:] - 1] = False
        out[free] = ids[np.arange(totals[-1]) + np.repeat(first - totals[:-1], n)]
        return cuts, out


def _encoder(shared, end_id: int, by_word: bool) -> _Encoder:
    """The tokenizer, built once in each Python worker."""
    key = hash((shared.value, end_id, by_word))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = _Encoder(shared.value, end_id, by_word)
    return _loaded[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False,
                      extra: tuple[str, ...] = (), options: dict[str, str] | None = None) -> None:
    """Encode ``docs`` (``doc_id, text`` and the ``extra`` columns) into ``folder``.

    ``end_id`` closes each document, so null and empty texts have that id only.
    ``by_word`` is for tokenizers that drop white space: words then have the
    same ids wherever they stand, and a repeated word is encoded once.  Rows go
    in the order of ``doc_id``, null first; rows that repeat an id are all
    written, by their texts' hashes.  ``part`` and ``offset`` give a document's
    file and the number of ids before it in there.  An empty table gives files
    without rows.
    """
    text_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra)

    def encode(batches):
        encoder, part, offset = _encoder(shared, end_id, by_word), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b, data, borders in words.slices(batch.column(1)):
                cuts, ids = encoder.run(data, borders)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.full(b - a, part, np.int32)),
                     pa.array(offset + cuts[:-1]), pa.array(np.diff(cuts)),
                     *(batch.column(i).slice(a, b - a) for i in range(2, batch.num_columns)),
                     pa.ListArray.from_arrays(cuts.astype(np.int32), ids)],
                    names=["doc_id", "part", "offset", "n_tokens", *extra, "tokens"])
                offset += len(ids)

    schema = StructType([*StructType.fromDDL("doc_id long, part int, offset long, n_tokens long"),
                         *(docs.schema[name] for name in extra), *StructType.fromDDL("tokens array<int>")])
    (docs.repartitionByRange(F.col("doc_id"), F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(encode, schema)
     .write.options(**(options or parquet_options())).parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids of all documents before each one.

    Only columns that a query uses are read.  The starts need one sum for each
    file, so the table that all executors get has as many rows as there are files.
    """
    rows = spark.read.parquet(folder)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    return rows.join(F.broadcast(files), "part").withColumn("start", F.col("ahead") + F.col("offset")) \
        .drop("part", "offset", "ahead")


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the unsigned crc32 of each document's ids as 32-bit little-endian."""

    def check(batches):
        for batch in batches:
            tokens = batch.column(3)
            cuts = tokens.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, and read place, length and checksum of each back from the files."""
    folder = Scratch(spark, "tokens").new_folder("files")
    write_token_files(table(spark, data_dir, "documents"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    return checksums(read_token_files(spark, folder))
