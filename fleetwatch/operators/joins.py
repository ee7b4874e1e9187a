"""Joins of many rows with a small table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is broadcast to every executor.
MAX_BROADCAST_ROWS = 500_000
# Rows of one key that one task should take.
TASK_ROWS = 2_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``keys, _n, _parts``: the keys with more than ``task_rows`` rows, and over how many tasks to spread them.

    It has at most one row per ``task_rows`` rows of ``df``, so it is small enough to broadcast.
    """
    from fleetwatch.sources import store
    store.shared_dir(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > task_rows)
    return counts.withColumn("_parts", F.ceil(F.col("_n") / task_rows).cast("int")).checkpoint(eager=True)


def join_small(df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` joined (``inner`` or ``left``) with ``side`` on ``keys``, so
    that a key with very many rows in ``df`` never lands in one task.

    ``side`` is written to the shared checkpoint folder and counted.  With at
    most ``max_rows`` rows it is broadcast.  In a larger one, the rows of hot
    keys are repeated once per ``task_rows`` rows of the key, and the rows of
    ``df`` are dealt over the copies by their content, which stays the same
    when a task runs again.
    """
    from fleetwatch.sources import store
    store.shared_dir(df.sparkSession)
    keys = list(keys)
    side = side.checkpoint(eager=True)
    if side.limit(max_rows + 1).count() <= max_rows:
        return df.join(F.broadcast(side), keys, how)
    hot = F.broadcast(hot_keys(df, keys, task_rows).drop("_n"))
    parts = F.coalesce("_parts", F.lit(1))
    side = side.join(hot, keys, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    dealt = df.join(hot, keys, "left").withColumn("_copy", F.pmod(F.xxhash64(*df.columns), parts).cast("int")).drop("_parts")
    return dealt.join(side, [*keys, "_copy"], how).drop("_copy")
