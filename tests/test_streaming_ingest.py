"""The ingest stream writes every line exactly once across restarts,
including a crash after a batch's output but before its commit."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetwatch.operators import ingest as I
from fleetwatch.streaming import ingest as S


def _drop_last_commit(checkpoint: str) -> int:
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_restart_writes_each_line_once(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    inbox = f"{scratch_dir}/inbox"
    out = f"{scratch_dir}/out"
    parts = lines.withColumn("_p", F.col("line_id") % 4)
    for p in range(2):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(f"{inbox}/part{p}")

    S.start_ingest(spark, f"{inbox}/*", out).awaitTermination()
    # Simulate a crash after the last batch wrote its folders but before
    # the batch was committed: the restart must redo it without doubling.
    _drop_last_commit(f"{out}/_checkpoint")
    for p in range(2, 4):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(f"{inbox}/part{p}")
    S.start_ingest(spark, f"{inbox}/*", out).awaitTermination()

    got = S.ingested(spark, out)
    want = I.parsed(lines)
    assert got.count() == want.count()
    assert got.select("line_id").distinct().count() == want.count()
    assert got.exceptAll(want).count() == 0
    bad = S.quarantined(spark, out)
    assert bad.count() + got.count() == lines.count()
