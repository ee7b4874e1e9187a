"""Token files: exact round trips against the tokenizer on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.scratch import Scratch
from fleetwatch.llm.token_files import checksums, parquet_options, read_token_files, write_token_files

FILES = {"word_bpe_49k.json": True, "byte_bpe_50k.json": False}


def odd_texts():
    """Texts made up for the test: markers, accents as separate characters, rare spaces, a very long one."""
    return ["", None, " ", "One one ONE\tone", "é é ́x ΣΑΣ Σ", "it's 'SO' it 's", "<|endoftext|> <|ENDOFTEXT|>a",
            "a b c\x1cd\x85e", "漢字 🙂‍↔️ ﬁ", "x" * 40_000, "lorem ipsum, dolor. " * 20_000, "12 345\r\n6"]


@pytest.mark.parametrize("name", FILES)
def test_round_trip(spark, name):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rows = [(i, t, "s") for i, t in enumerate(odd_texts())] + [(None, "no id", "s"), (3, "again", None)]
    folder = Scratch(spark, "test").new_folder("files")
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    write_token_files(df.withColumn("part", F.lit("x")), folder, file, 2, FILES[name], extra=("source",))
    back = read_token_files(spark, folder)
    got = back.orderBy("start").collect()
    want = {(r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]), r[2]) for r in rows}
    assert {(r.doc_id, tuple(r.tokens), r.source) for r in got} == want and len(got) == len(rows)
    assert [r.doc_id is not None and r.doc_id for r in got] == sorted(r.doc_id is not None and r.doc_id for r in got)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.tokens))
        start += r.n_tokens
    for r in checksums(back).collect():
        same = [g for g in got if g.start == r.start][0]
        assert r.ids_crc32 == zlib.crc32(np.array(same.tokens, "<u4").tobytes())


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_encoding_and_row_groups(spark, encoding):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sequence("id", F.col("id") + 40)).alias("text"))
    folder = Scratch(spark, "test").new_folder("files")
    write_token_files(df.coalesce(1), folder, file, 2, True, options=parquet_options(encoding, row_group=100_000))
    part = next(f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".parquet"))
    meta = pq.ParquetFile(f"{folder.removeprefix('file:')}/{part}").metadata
    column = meta.row_group(0).column(meta.num_columns - 1)
    assert ("DELTA_BINARY_PACKED" if encoding == "delta" else "PLAIN_DICTIONARY") in column.encodings
    assert column.has_offset_index and column.has_column_index


def test_empty_table(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = Scratch(spark, "test").new_folder("files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, file, 2, True)
    assert checksums(read_token_files(spark, folder)).count() == 0
