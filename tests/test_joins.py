"""Joins with a small side, broadcast or spread over copies of it."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.joins import join_small
from fleetwatch.operators.series import assign_blocks, block_of, with_neighbours, with_row_number


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_broadcast(spark, how):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7))
                                    .alias("sensor_id"), "id")
    side = spark.createDataFrame([("hot", 1.0), ("s1", 2.0), ("s2", None)], "sensor_id string, level double")
    small = join_small(rows, side, ["sensor_id"], how)
    spread = join_small(rows, side, ["sensor_id"], how, max_rows=0, task_rows=500)
    assert spread.columns == small.columns
    assert sorted(spread.collect(), key=str) == sorted(small.collect(), key=str)


def test_rows_of_one_key_meet_in_several_tasks(spark):
    rows = spark.range(20_000).select(F.lit("hot").alias("sensor_id"), "id")
    side = spark.createDataFrame([("hot", 1.0)], "sensor_id string, level double")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = (join_small(rows, side, ["sensor_id"], max_rows=0, task_rows=1000)
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) > 2 and max(r["count"] for r in sizes) < 12_000


def test_blocks_hold_similar_numbers_of_rows_despite_a_wild_time(spark):
    ids = spark.range(20_000).withColumn("t", F.when(F.col("id") == 7, 10 ** 15).otherwise(F.col("id") * F.col("id") % 9973))
    rows = ids.withColumn("sensor_id", F.when(F.col("id") < 19_000, "hot").otherwise("small"))
    blocks = assign_blocks(rows, ["sensor_id"], "t", block_rows=2000)
    sizes = blocks.groupBy("sensor_id", "_blk").agg(F.count("*").alias("n"), F.min("t").alias("a"), F.max("t").alias("b")).collect()
    hot = sorted((r["_blk"], r["a"], r["b"], r["n"]) for r in sizes if r.sensor_id == "hot")
    assert len(hot) == 10 and max(h[3] for h in hot) < 2500 and all(x[2] < y[1] for x, y in zip(hot, hot[1:]))
    assert [r["n"] for r in sizes if r.sensor_id == "small"] == [1000]


def test_positions_and_neighbours_across_blocks(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("k"), (F.col("id") * 7919 % 5003).alias("t"))
    numbered = with_row_number(rows, ["k"], ["t"], "rn", block_rows=300)
    near = with_neighbours(rows, ["k"], ["t"], ["t"], before=3, after=2, block_rows=300)
    for k in (0, 1):
        t = sorted(i * 7919 % 5003 for i in range(5000) if i % 2 == k)
        assert {(r.t, r.rn) for r in numbered.filter(F.col("k") == k).collect()} == {(v, i + 1) for i, v in enumerate(t)}
        for r in near.filter(F.col("k") == k).collect():
            i = t.index(r.t)
            assert [x.t for x in r._prev] == t[max(0, i - 3):i] and [x.t for x in r._next] == t[i + 1:i + 3]


def test_blocks_of_a_long_series_are_found_by_bisection(spark):
    ends = [3 * i for i in range(999)]
    rows = spark.range(-5, 3100).select(F.col("id").alias("t"), F.lit(ends).alias("_ends"))
    found = rows.withColumn("_blk", block_of("t"))
    assert all(r["_blk"] == bisect_left(ends, r.t) for r in found.select("t", "_blk").collect())
    # A row looks at a few ends, not at all of them.
    assert "filter(_ends" not in found._jdf.queryExecution().toString()
    assert {r["_blk"] for r in rows.withColumn("_ends", F.lit(None).cast("array<long>")).select(block_of("t").alias("_blk")).collect()} == {0}
