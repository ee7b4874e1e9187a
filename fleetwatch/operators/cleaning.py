"""One usable reading per sensor and time; every other row is set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import DEFAULT_PERIOD_MS, is_finite
from fleetwatch.operators.joins import join_small
from fleetwatch.operators.series import DEFAULT_BLOCK_ROWS, assign_blocks

# Value that sensors send in place of a failed measurement.
SENTINEL = -999.0
_TIME = ["sensor_id", "ts_ms"]


def is_usable(value: str = "value") -> Column:
    """Finite and not the sentinel."""
    return F.coalesce(is_finite(value) & (F.col(value) != SENTINEL), F.lit(False))


def _times(readings: DataFrame) -> DataFrame:
    """Per sensor and time: the usable row with the smallest ``seq``, all rows and distinct usable values."""
    seq, value = F.when(is_usable(), F.col("seq")), F.when(is_usable(), F.col("value"))
    values = F.collect_set(F.when(is_usable(), F.col("value") + 0.0))  # -0.0 is 0.0
    # Hardly any time repeats, so sums before the rows move would only fill memory.
    times = readings.repartition(*_TIME).groupBy(*_TIME).agg(F.min(seq).alias("seq"), F.min_by(value, seq).alias("value"), F.count(F.lit(1)).alias("n_rows"),
                                         F.size(values).cast("long").alias("n_values"))
    kept = F.when(F.col("seq").isNotNull(), F.struct("seq", "value"))
    return times.select(*_TIME, kept.alias("kept"), "n_rows", "n_values")


def clean(readings: DataFrame) -> DataFrame:
    """``seq, sensor_id, ts_ms, value, n_rows, n_values``: one row per time with a usable value.

    ``n_rows`` counts all rows of the sensor and time, ``n_values`` their distinct
    usable values; two or more mark a conflict.  Rows are summed up as they come, so a
    time that repeats very often takes no more room than others.
    """
    return _times(readings).filter("kept IS NOT NULL").select("kept.seq", *_TIME, "kept.value", "n_rows", "n_values")


def set_aside(readings: DataFrame) -> DataFrame:
    """``seq, sensor_id, ts_ms, value, reason`` of every row that :func:`clean` leaves out, once per occurrence.

    ``unusable`` values come first.  ``re-delivered`` rows repeat a whole row, its
    ``seq`` included.  ``retransmitted`` ones repeat the kept value under another
    ``seq``, and ``conflicting`` ones give the same time another value.
    """
    rows = readings.groupBy("seq", *_TIME, "value").agg(F.count(F.lit(1)).cast("int").alias("n"))
    rows = rows.join(_times(readings), _TIME)
    is_kept = F.col("seq") == F.col("kept.seq")
    other = F.when(F.col("value") == F.col("kept.value"), "retransmitted").otherwise("conflicting")
    reasons = (F.when(~is_usable(), F.array_repeat(F.lit("unusable"), F.col("n")))
               .otherwise(F.concat(F.array_repeat(other, F.when(is_kept, 0).otherwise(1)),
                                   F.array_repeat(F.lit("re-delivered"), F.col("n") - 1))))
    return rows.select("seq", *_TIME, "value", F.explode(reasons).alias("reason"))


def regular_series(cleaned: DataFrame, sensors: DataFrame, bridged: int = 3, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``sensor_id, ts_ms, value, segment_ts_ms``: readings put on whole multiples of the sensor's period.

    Times between two readings at most ``bridged`` periods (one or more) apart lie on the straight
    line between them.  Longer gaps stay open and start a new segment, which its
    first time names.  ``sensors`` gives ``period_ms``; without a positive one it is 10 s.
    """
    period = F.when(F.col("period_ms") > 0, F.col("period_ms")).otherwise(DEFAULT_PERIOD_MS).cast("long")
    rows = assign_blocks(cleaned.select("sensor_id", "ts_ms", "value"), ["sensor_id"], "ts_ms", block_rows)
    # The last reading before each block, and whether its sensor has several.
    blocks = Window.partitionBy("sensor_id").orderBy("_blk")
    ends = rows.groupBy("sensor_id", "_blk").agg(F.max("ts_ms").alias("_ts"), F.max_by("value", "ts_ms").alias("_value"))
    ends = ends.join(sensors.select("sensor_id", period.alias("step")), "sensor_id", "left").select(
        "sensor_id", "_blk", F.coalesce("step", F.lit(DEFAULT_PERIOD_MS).cast("long")).alias("step"),
        F.lag("_ts").over(blocks).alias("_ts"), F.lag("_value").over(blocks).alias("_value"),
        (F.count(F.lit(1)).over(Window.partitionBy("sensor_id")) > 1).alias("_cut"))
    rows = join_small(rows, ends, ["sensor_id", "_blk"])
    order = Window.partitionBy("sensor_id", "_blk").orderBy("ts_ms")

    def linked(rows: DataFrame) -> DataFrame:
        """Rows with the one before, whether it is ``near``, and the latest ``start`` of their block: a row with none near before it."""
        rows = rows.withColumn("prev_ts_ms", F.coalesce(F.lag("ts_ms").over(order), "_ts")).withColumn(
            "prev_value", F.coalesce(F.lag("value").over(order), "_value"))
        near = F.coalesce(F.col("ts_ms") - F.col("prev_ts_ms") <= bridged * F.col("step"), F.lit(False))
        return rows.withColumn("near", near).withColumn("start", F.max(F.when(~near, F.col("ts_ms"))).over(order))

    starts = linked(rows.filter("_cut")).groupBy("sensor_id", "_blk").agg(F.max("start").alias("_start"))
    earlier = F.max("_start").over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    rows = join_small(linked(rows), starts.select("sensor_id", "_blk", earlier.alias("_start")), ["sensor_id", "_blk"], "left")
    last = F.col("ts_ms") - F.pmod("ts_ms", "step")
    after = F.col("prev_ts_ms") - F.pmod("prev_ts_ms", "step") + F.col("step")
    first = F.when(F.col("near"), after).otherwise(F.col("ts_ms"))
    # Readings near each other fill all times from the first of them on, so a segment begins at the first time from there.
    start = F.coalesce("start", "_start")
    grid = rows.filter(first <= last).withColumn("segment_ts_ms", start + F.pmod(-start, F.col("step"))).withColumn(
        "t", F.explode(F.sequence(first, last, F.col("step"))))
    share = (F.col("t") - F.col("prev_ts_ms")) / (F.col("ts_ms") - F.col("prev_ts_ms"))
    line = F.col("prev_value") + share * (F.col("value") - F.col("prev_value"))
    return grid.select("sensor_id", F.col("t").alias("ts_ms"),
                       F.when(F.col("t") == F.col("ts_ms"), F.col("value")).otherwise(line).alias("value"), "segment_ts_ms")
