"""Transmission gaps: seconds since the same sensor's previous reading.

Gaps come from :func:`fleetwatch.operators.series.with_previous`, so even a
sensor holding a large share of all rows is ordered in many tasks.  Every
statistic over gaps is built from ``(group, gap) -> count`` histograms:
gaps are whole seconds, so histograms stay small however many rows feed
them, and exact percentiles follow from cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import HOUR_MS, bucket_start_ms, half_even_seconds, to_ts
from fleetwatch.operators.series import DEFAULT_BLOCK_ROWS, with_previous


def transmission_gaps(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``gap_s``: ``(ts_ms - previous ts_ms) / 1000`` rounded half to even,
    in ``(ts_ms, seq)`` order per sensor; null on a sensor's first row."""
    out = with_previous(readings, ["sensor_id"], ["ts_ms", "seq"], ["ts_ms"], block_rows=block_rows)
    return (out.withColumn("gap_s", half_even_seconds(F.col("ts_ms") - F.col("prev_ts_ms")))
            .drop("prev_ts_ms"))


def gap_histogram(gaps: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Rows per distinct non-null gap within each group of ``by``."""
    return (gaps.filter(F.col("gap_s").isNotNull()).groupBy(*by, "gap_s")
            .agg(F.count(F.lit(1)).alias("n")))


def window_gap_histogram(gaps: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Gap counts per sensor and window; gaps cross window edges."""
    g = gaps.withColumn("_ws", bucket_start_ms("ts_ms", width_ms))
    h = gap_histogram(g, ("sensor_id", "_ws"))
    return h.select("sensor_id", to_ts("_ws").alias("window_start"), "gap_s", "n")


def dominant_period(hist: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """The most frequent gap per group (ties to the smaller) and its share."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("gap_s"))
    tot = Window.partitionBy(*by)
    ranked = hist.select(*by, "gap_s", "n", F.row_number().over(w).alias("_r"),
                         F.sum("n").over(tot).alias("n_gaps"))
    top = ranked.filter(F.col("_r") == 1)
    return top.select(*by, F.col("gap_s").alias("period_s"), F.col("n").alias("n_period"),
                      F.col("n_gaps").cast("long"),
                      (F.col("n") / F.col("n_gaps")).alias("share"))


def percentiles_from_histogram(hist: DataFrame, by: Sequence[str], probs: Sequence[float],
                               names: Sequence[str]) -> DataFrame:
    """Exact linear-interpolation percentiles (position ``(n - 1) * p`` of the
    sorted values) from a ``(group, gap_s, n)`` histogram.

    Each group's distinct values are ranked by cumulative counts; the
    values at the two neighbouring order statistics are interpolated.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy("gap_s")
    cum = hist.select(*by, "gap_s", "n",
                      (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
                      .alias("_below"),
                      F.sum("n").over(Window.partitionBy(*by)).alias("_tot"))
    aggs = [F.sum("n").alias("n_gaps")]
    for p, name in zip(probs, names):
        pos = (F.col("_tot") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        # Value whose rank range [below, below + n) holds a 0-based rank.
        def holds(rank):
            return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("n"))
        aggs += [F.max(F.when(holds(lo), F.col("gap_s"))).alias(f"_{name}_lo"),
                 F.max(F.when(holds(hi), F.col("gap_s"))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
    out = cum.groupBy(*by).agg(*aggs)
    cols = [*by, F.col("n_gaps").cast("long")]
    for name in names:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo + (hi - lo) * f).alias(name))
    return out.select(*cols)


def approx_gap_quantiles(gaps: DataFrame, probs=(0.5, 0.9, 0.99),
                         names=("p50_s", "p90_s", "p99_s"), accuracy: int = 10_000) -> DataFrame:
    """Approximate gap percentiles per sensor from mergeable sketches
    (``percentile_approx``: partial sketches per task, merged per sensor)."""
    g = gaps.filter(F.col("gap_s").isNotNull())
    out = g.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile_approx("gap_s", list(probs), accuracy).alias("_q"))
    return out.select("sensor_id", "n_gaps",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
