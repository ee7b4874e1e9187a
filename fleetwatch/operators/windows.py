"""Time buckets: tumbling windows, dense window grids and expected counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import (DAY_MS, HOUR_MS, bucket_start_ms, day_start_ms,
                                          expected_per_window, is_valid, to_ts)
from fleetwatch.operators.joins import join_small


def tumbling_windows(readings: DataFrame, width_ms: int, origin: str = "first_midnight") -> DataFrame:
    """Assign every reading to ``[window_start_ms, window_end_ms)``.

    ``origin='first_midnight'`` counts windows from UTC midnight of the day of
    the sensor's first reading; ``origin='epoch'`` from 1970-01-01.  When the
    width divides a day both give the same windows, so no per-sensor minimum
    is computed then.
    """
    if origin == "epoch" or DAY_MS % width_ms == 0:
        start = bucket_start_ms("ts_ms", width_ms)
        out = readings
    else:
        firsts = readings.groupBy("sensor_id").agg(F.min("ts_ms").alias("_first"))
        out = join_small(readings, firsts, ["sensor_id"])
        start = bucket_start_ms("ts_ms", width_ms, day_start_ms("_first"))
    out = out.withColumn("window_start_ms", start.cast("long"))
    return (out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(width_ms))
            .drop("_first"))


def sensor_periods(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Registered sampling period per reporting sensor (default 10 s) and
    the expected readings per hour ``E = floor(3600000 / period_ms)``."""
    ids = readings.select("sensor_id").distinct()
    reg = sensors.select("sensor_id", F.col("period_ms").cast("long").alias("_p"),
                         F.lit(True).alias("_reg"))
    out = ids.join(reg, "sensor_id", "left")
    return out.select(
        "sensor_id",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
        F.coalesce("_p", F.lit(10_000).cast("long")).alias("period_ms"),
        expected_per_window("_p").alias("expected_per_hour"))


def expected_by_sensor(sensors: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """``sensor_id, E`` for registered sensors; callers default the rest."""
    return sensors.select("sensor_id", expected_per_window("period_ms", width_ms).alias("E"))


def with_expected(windows: DataFrame, sensors: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Attach ``E`` to a per-sensor table (the default period when unregistered)."""
    e = expected_by_sensor(sensors, width_ms)
    default = expected_per_window(F.lit(None).cast("long"), width_ms)
    return (windows.join(e, "sensor_id", "left")
            .withColumn("E", F.coalesce(F.col("E"), default)))


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Rows and valid rows per sensor and UTC hour (non-empty hours only)."""
    return (readings.withColumn("ws_ms", bucket_start_ms("ts_ms", HOUR_MS))
            .groupBy("sensor_id", "ws_ms")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_valid("value")).alias("n_valid")))


def window_grid(spans: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Every window from midnight of each sensor's first day through the
    window holding its last reading.  ``spans`` has ``sensor_id, lo, hi``.

    Expands day by day first, then hour by hour inside each day, so a long
    outage never builds one huge array.
    """
    days = spans.select(
        "sensor_id", "hi",
        F.explode(F.sequence(day_start_ms("lo"), day_start_ms("hi"), F.lit(DAY_MS).cast("long")))
        .alias("_day"))
    per_day = DAY_MS // width_ms
    last = bucket_start_ms("hi", width_ms)
    grid = days.select(
        "sensor_id", "_day", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("_i"))
    grid = grid.select("sensor_id", (F.col("_day") + F.col("_i") * F.lit(width_ms)).alias("ws_ms"),
                       last.alias("_last"))
    return grid.filter(F.col("ws_ms") <= F.col("_last")).drop("_last")


def dense_windows(readings: DataFrame) -> DataFrame:
    """Every hourly window of every sensor with counts, empty ones included."""
    spans = readings.groupBy("sensor_id").agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"))
    counts = hourly_counts(readings)
    grid = window_grid(spans)
    out = grid.join(counts, ["sensor_id", "ws_ms"], "left")
    return out.select(
        "sensor_id", to_ts("ws_ms").alias("window_start"),
        to_ts(F.col("ws_ms") + HOUR_MS).alias("window_end"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"))
