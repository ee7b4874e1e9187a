"""Input identity of stored results: every file's size and time, read from
folder listings, and a different identity once a file is replaced."""

from __future__ import annotations

import os
import time

from fleetwatch.sources import store


def test_identity_lists_every_file_and_sees_replacement(spark, scratch_dir):
    out = f"{scratch_dir}/parts"
    spark.range(0, 5000).repartition(4).write.parquet(out)
    df = spark.read.parquet(out)
    ident = store.input_identity(spark, df)
    assert len(ident) == len(df.inputFiles()) == 4
    for path, size, mtime in ident:
        assert os.path.getsize(path.replace("file://", "").replace("file:", "")) == size
        assert mtime > 0
    time.sleep(1.1)
    victim = ident[0][0].replace("file://", "").replace("file:", "")
    with open(victim, "ab") as fh:
        fh.write(b"\0")
    # Statuses are listed afresh, so the same DataFrame shows the change.
    again = store.input_identity(spark, df)
    assert store.result_key("x", again, {}) != store.result_key("x", ident, {})
