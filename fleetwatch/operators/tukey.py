"""Tukey fences per sensor and window, labels and window summaries.

Quartiles are exact and interpolate linearly at ``(n - 1) * p`` like NumPy's
default.  Equal values of a window are counted first, so that only its distinct
values are put in order, never its rows.  Fences are joined back to readings by
``(sensor_id, window)`` without gathering a hot window's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import HOUR_MS, bucket_start_ms, is_valid, to_ts
from fleetwatch.operators.joins import join_small
from fleetwatch.operators.series import with_row_number

DEFAULT_K = 3.0


def valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_valid("value"))


def with_window(readings: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Add ``ws_ms``, the start of the reading's UTC window in epoch ms."""
    return readings.withColumn("ws_ms", bucket_start_ms("ts_ms", width_ms))


def quartiles(readings: DataFrame, width_ms: int = HOUR_MS, exact: bool = True,
              accuracy: int = 10_000) -> DataFrame:
    """``sensor_id, ws_ms, n, q1, q3`` per non-empty window of valid readings.
    ``exact=False`` uses mergeable quantile sketches (``percentile_approx``)."""
    v, window = with_window(valid_readings(readings), width_ms), ["sensor_id", "ws_ms"]
    if not exact:
        q = F.percentile_approx("value", [0.25, 0.75], accuracy)
        out = v.groupBy(*window).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        return out.select(*window, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    counts = v.groupBy(*window, "value").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*window)
    counts = counts.select(*window, "value", "_c", F.sum("_c").over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
                           F.sum("_c").over(whole).alias("n"))

    def at(position: Column) -> Column:
        """The value at a 0-based position in order of size."""
        return F.max(F.when((F.col("_upto") > position) & (F.col("_upto") - F.col("_c") <= position), F.col("value")))

    places = {name: (F.col("n") - 1) * share for name, share in (("q1", 0.25), ("q3", 0.75))}
    around = [at(edge(place)).alias(name + end) for name, place in places.items() for end, edge in (("_lo", F.floor), ("_hi", F.ceil))]

    def between(name: str) -> Column:
        lo, hi, place = F.col(name + "_lo"), F.col(name + "_hi"), places[name]
        return F.when(lo == hi, lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi).alias(name)

    return counts.groupBy(*window, "n").agg(*around).select(*window, "n", between("q1"), between("q3"))


def fences_from(quart: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Add ``lower = q1 - k * IQR`` and ``upper = q3 + k * IQR``."""
    q1, q3 = F.col("q1"), F.col("q3")
    return quart.select("*", (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
                        (q3 + F.lit(k) * (q3 - q1)).alias("upper"))


def fences(readings: DataFrame, k: float = DEFAULT_K, width_ms: int = HOUR_MS,
           exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """``sensor_id, ws_ms, n, q1, q3, lower, upper`` per non-empty window."""
    return fences_from(quartiles(readings, width_ms, exact, accuracy), k)


def fences_table(readings: DataFrame, k: float = DEFAULT_K, exact: bool = True) -> DataFrame:
    f = fences(readings, k, exact=exact)
    return f.select("sensor_id", to_ts("ws_ms").alias("window_start"), "n", "q1", "q3",
                    "lower", "upper")


def label_with(readings: DataFrame, fence_table: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Valid readings with ``ws_ms`` and ``is_outlier`` against the fences of
    their own window (a value on a fence is an inlier).

    The fence table has one small row per window; it is broadcast when its
    count allows, and otherwise a window's readings are dealt over several
    tasks.
    """
    v = with_window(valid_readings(readings), width_ms)
    f = fence_table.select("sensor_id", "ws_ms", "lower", "upper")
    out = join_small(v, f, ["sensor_id", "ws_ms"])
    return (out.withColumn("is_outlier", (F.col("value") < F.col("lower"))
                           | (F.col("value") > F.col("upper")))
            .drop("lower", "upper"))


def label(readings: DataFrame, k: float = DEFAULT_K, width_ms: int = HOUR_MS) -> DataFrame:
    """Valid readings labelled against their window's fences."""
    return label_with(readings, fences(readings, k, width_ms), width_ms)


def window_summary(labelled: DataFrame, expected: DataFrame, missing: str = "abs",
                   width_ms: int = HOUR_MS) -> DataFrame:
    """Outlier, inlier and missing counts per sensor and non-empty window.

    ``labelled`` has ``sensor_id, ws_ms, is_outlier``; ``expected`` has
    ``sensor_id, E`` per sensor.  ``missing='abs'`` counts ``|E - n|`` (a
    surplus counts as missing); ``'signed'`` gives ``E - n``.
    """
    counts = labelled.groupBy("sensor_id", "ws_ms").agg(
        F.count_if(F.col("is_outlier")).alias("n_out"),
        F.count_if(~F.col("is_outlier")).alias("n_in"))
    out = counts.join(expected, "sensor_id", "left")
    diff = F.col("E") - F.col("n_out") - F.col("n_in")
    miss = F.abs(diff) if missing == "abs" else diff
    return out.select("sensor_id", to_ts("ws_ms").alias("window_start"),
                      to_ts(F.col("ws_ms") + width_ms).alias("window_end"),
                      "n_out", "n_in", miss.cast("long").alias("n_miss"))


def dense_summary(readings: DataFrame, labelled: DataFrame, expected: DataFrame,
                  width_ms: int = HOUR_MS) -> DataFrame:
    """Window counts for every window from midnight of each sensor's first
    day through the window of its last reading (all rows, valid or not), so
    that an empty window counts all ``E`` readings as missing."""
    from fleetwatch.operators.windows import window_grid
    spans = readings.groupBy("sensor_id").agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"))
    grid = window_grid(spans, width_ms)
    counts = labelled.groupBy("sensor_id", "ws_ms").agg(
        F.count_if(F.col("is_outlier")).alias("n_out"),
        F.count_if(~F.col("is_outlier")).alias("n_in"))
    out = grid.join(counts, ["sensor_id", "ws_ms"], "left").join(expected, "sensor_id", "left")
    n_out = F.coalesce("n_out", F.lit(0)).cast("long")
    n_in = F.coalesce("n_in", F.lit(0)).cast("long")
    return out.select("sensor_id", to_ts("ws_ms").alias("window_start"),
                      to_ts(F.col("ws_ms") + width_ms).alias("window_end"),
                      n_out.alias("n_out"), n_in.alias("n_in"),
                      F.abs(F.col("E") - n_out - n_in).cast("long").alias("n_miss"))


def sensor_report(summary: DataFrame, with_missing: bool = True) -> DataFrame:
    """Per-sensor totals and ``pct_out = 100 * out / (out + in)``."""
    aggs = [F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in")]
    if with_missing:
        aggs.append(F.sum("n_miss").alias("n_miss"))
    out = summary.groupBy("sensor_id").agg(*aggs)
    cols = ["sensor_id", F.col("n_out").cast("long"), F.col("n_in").cast("long")]
    if with_missing:
        cols.append(F.col("n_miss").cast("long"))
    pct = F.try_divide(F.col("n_out") * 100.0, F.col("n_out") + F.col("n_in"))
    return out.select(*cols, pct.alias("pct_out"))


def outlier_episodes(labelled: DataFrame) -> DataFrame:
    """Longest runs of consecutive outliers in each sensor's ``(ts_ms, seq)`` order.

    An outlier's position among all rows less its position among the outliers
    stays the same through a run, wherever hours or blocks of rows end.
    """
    numbered = with_row_number(labelled, ["sensor_id"], ["ts_ms", "seq"], "_row")
    # Only the outliers are numbered again; they are few, and looked at several times.
    outliers = numbered.filter("is_outlier").select("seq", "sensor_id", "ts_ms", "value", "_row").checkpoint(eager=True)
    alone = with_row_number(outliers, ["sensor_id"], ["_row"], "_nth")
    return alone.groupBy("sensor_id", (F.col("_row") - F.col("_nth")).alias("_run")).agg(
        F.min_by("seq", "_row").alias("first_seq"), F.min("ts_ms").alias("start_ts_ms"),
        F.max("ts_ms").alias("end_ts_ms"), F.count(F.lit(1)).alias("n_rows"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value")).drop("_run")
