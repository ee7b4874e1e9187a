"""Local Outlier Factor jobs: whole-series and windowed scores, the
windowed detector's history sizes, summaries and detector comparisons.

Jobs use one neighbour (k = 1) in raw ``(ts_ms, value)`` space unless
stated, and the cut-off ``lof > 1.5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_finite, sensor_type, to_ts
from fleetwatch.operators import lof as L
from fleetwatch.operators import tukey as tk
from fleetwatch.operators.joins import join_small
from fleetwatch.operators.windows import with_expected
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

_VALID = "value IS NOT NULL AND NOT isnan(value)"


def _lof_sql(time_scale: str = "") -> str:
    """Whole-series LOF by brute force over all pairs of a sensor's points."""
    dt = f"(a.ts_ms - b.ts_ms)::DOUBLE{time_scale}"
    return f"""
WITH v AS (SELECT seq, sensor_id, ts_ms, value,
                  row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS rk
           FROM readings WHERE {_VALID}),
nn AS (SELECT a.sensor_id, a.rk,
              min({{'d': sqrt({dt} * {dt} + (a.value - b.value) * (a.value - b.value)), 'r': b.rk}}) AS m
       FROM v a JOIN v b ON a.sensor_id = b.sensor_id AND a.rk <> b.rk GROUP BY 1, 2),
k AS (SELECT sensor_id, rk, m.r AS nn, m.d AS kd FROM nn),
l AS (SELECT a.sensor_id, a.rk, a.nn, 1.0 / (greatest(b.kd, a.kd) + 1e-10) AS lrd
      FROM k a JOIN k b ON a.sensor_id = b.sensor_id AND b.rk = a.nn),
s AS (SELECT a.sensor_id, a.rk, b.lrd / a.lrd AS lof
      FROM l a JOIN l b ON a.sensor_id = b.sensor_id AND b.rk = a.nn)
SELECT v.seq, v.sensor_id, v.ts_ms, v.value, s.lof, coalesce(s.lof > 1.5, false) AS is_outlier
FROM v LEFT JOIN s USING (sensor_id, rk)
"""


LOF_SCORES_SQL = _lof_sql()
LOF_SCORES_TIME_SCALED_SQL = _lof_sql(" * 0.001")


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series LOF of every valid reading."""
    return series_labels(spark, data_dir)


def lof_scores_time_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series LOF with time in seconds, so values weigh more."""
    return series_labels(spark, data_dir, time_scale=0.001)


def _report(labelled: DataFrame) -> DataFrame:
    out = labelled.groupBy("sensor_id").agg(F.count_if("is_outlier").alias("n_out"),
                                            F.count_if(~F.col("is_outlier")).alias("n_in"))
    return out.select("sensor_id", F.col("n_out").cast("long"), F.col("n_in").cast("long"),
                      (F.col("n_out") * 100.0 / (F.col("n_out") + F.col("n_in"))).alias("pct_out"))


def lof_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series LOF detection: label every valid reading, write the
    labelled rows per sensor (header, UTC date-times) and the per-sensor
    report, and return the report."""
    from fleetwatch.sources import layouts
    lab = series_labels(spark, data_dir)
    out_dir = store.run_dir(spark, "lof_series_job")
    layouts.write_labelled(lab, out_dir, "labelled", flag="is_in")
    report = _report(lab)
    report.write.option("header", "true").csv(f"{out_dir}/report")
    return report


LOF_SERIES_JOB_SQL = f"""
SELECT sensor_id, count(*) FILTER (is_outlier) AS n_out, count(*) FILTER (NOT is_outlier) AS n_in,
       100.0 * count(*) FILTER (is_outlier) / count(*) AS pct_out
FROM ({LOF_SCORES_SQL}) GROUP BY 1
"""


def lof_neighbour_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers and inliers per sensor for one to five neighbours, to choose
    their number.  Only finite values take part."""
    return L.outliers_by_neighbours(T.readings(spark, data_dir).filter(is_finite("value")), most=5)


def _points_and_expected(spark: SparkSession, data_dir: str):
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    return L.hourly_points(readings), expected


def lof_trailing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """History size, warm-up flag and fit size of every non-empty window."""
    points, expected = _points_and_expected(spark, data_dir)
    ctx = L.warmup_context(points, expected)
    return ctx.select("sensor_id", to_ts("ws_ms").alias("window_start"),
                      F.col("n").cast("long").alias("n_window"), F.col("h").alias("n_history"),
                      "warmup", (F.col("h") + F.col("n")).cast("long").alias("n_fit"))


LOF_TRAILING_CONTEXT_SQL = f"""
WITH RECURSIVE w AS (
  SELECT r.sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, count(*) AS n,
         any_value(coalesce(floor(3600000 / s.period_ms), 360))::BIGINT AS e
  FROM readings r LEFT JOIN sensors s USING (sensor_id) WHERE {_VALID} GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ws) AS i FROM w),
walk AS (
  SELECT sensor_id, i, ws, n, CASE WHEN n < e THEN n ELSE 0 END AS h, n < e AS warm FROM o WHERE i = 1
  UNION ALL
  SELECT o.sensor_id, o.i, o.ws, o.n, CASE WHEN walk.h + o.n < o.e THEN walk.h + o.n ELSE walk.h END,
         walk.h + o.n < o.e
  FROM walk JOIN o ON o.sensor_id = walk.sensor_id AND o.i = walk.i + 1)
SELECT sensor_id, epoch_ms(ws) AS window_start, n AS n_window, h AS n_history, warm AS warmup,
       h + n AS n_fit
FROM walk
"""


def _stored(spark: SparkSession, data_dir: str, name: str, params: dict, compute) -> DataFrame:
    """``compute()`` stored once per input (readings and sensors files) and
    parameters, so the jobs that share labels read them back instead of
    refitting."""
    ident = (store.input_identity(spark, T.readings(spark, data_dir))
             + store.input_identity(spark, T.sensors(spark, data_dir)))
    return store.load_or_compute(spark, name, store.result_key(name, ident, params), compute)


def windowed_labels(spark: SparkSession, data_dir: str, trailing: bool = False, neighbours: int = 1) -> DataFrame:
    """Windowed LOF labels (``ws_ms`` included), computed once per input."""
    def compute():
        points, expected = _points_and_expected(spark, data_dir)
        ctx = (L.trailing_context(points, expected) if trailing
               else L.warmup_context(points, expected))
        return L.windowed_lof(points, ctx, neighbours=neighbours)
    return _stored(spark, data_dir, "lof_windowed_labels",
                   {"trailing": trailing, "k": neighbours, "cutoff": L.LOF_CUTOFF}, compute)


def series_labels(spark: SparkSession, data_dir: str, time_scale: float = 1.0, neighbours: int = 1) -> DataFrame:
    """Whole-series LOF labels, computed once per input."""
    return _stored(spark, data_dir, "lof_series_labels",
                   {"time_scale": time_scale, "k": neighbours, "cutoff": L.LOF_CUTOFF},
                   lambda: L.series_lof(T.readings(spark, data_dir), time_scale, neighbours))


def lof_windowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF of each reading fitted on its hour plus the warm-up history."""
    return windowed_labels(spark, data_dir).drop("ws_ms")


def lof_windowed_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF of each reading fitted on its hour plus the E earlier readings."""
    return windowed_labels(spark, data_dir, trailing=True).drop("ws_ms")


def window_job_results(spark: SparkSession, data_dir: str):
    """Windowed labels (stored once in the shared folder) and the signed
    window summary."""
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    lab = windowed_labels(spark, data_dir)
    summary = tk.window_summary(lab, expected, missing="signed")
    return lab, summary


def lof_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed LOF detection: label every valid reading, write labelled
    rows per sensor (inlier flag 1 / -1), window summaries and the
    per-sensor report; return the window summary."""
    from fleetwatch.sources import layouts
    lab, summary = window_job_results(spark, data_dir)
    summary = summary.checkpoint(eager=True)
    out_dir = store.run_dir(spark, "lof_window_job")
    layouts.write_labelled(lab, out_dir, "labelled", flag="is_in")
    layouts.write_windows(summary, out_dir)
    tk.sensor_report(summary).write.option("header", "true").csv(f"{out_dir}/report")
    return summary


def lof_window_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor totals of the windowed detector's window summaries."""
    _, summary = window_job_results(spark, data_dir)
    return tk.sensor_report(summary)


def compare_lof_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, rows flagged by windowed LOF, whole-series LOF, both or
    neither."""
    return _agreement(windowed_labels(spark, data_dir), series_labels(spark, data_dir),
                      ["n_both", "n_window_only", "n_series_only", "n_neither"])


def _agreement(a: DataFrame, b: DataFrame, names: list[str] | None = None, by: Column | None = None) -> DataFrame:
    """Counts of rows that two labellings of the same rows flag both, the first
    only, the second only and neither; without ``names``, ``n_valid`` and the numbers
    that the first, the second and both flag.

    Only flagged rows have to meet.  Copies of one row share their labels; where they
    do not (ties at the cut-off), flagged copies are paired first.
    """
    keys, by = ["seq", "sensor_id", "ts_ms", "value"], F.col("sensor_id") if by is None else by
    n = a.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = [df.filter("is_outlier").select(*keys, F.lit(i).alias("_side")) for i, df in enumerate((a, b))]
    flagged = flagged[0].unionByName(flagged[1]).groupBy(*keys).agg(
        F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b"))
    flagged = flagged.groupBy("sensor_id").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.least("a", "b")).alias("both"))
    out = n.join(flagged, "sensor_id", "left").groupBy(by).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n", "a", "b", "both")))
    n, a, b, both = (F.col(c) for c in ("n", "a", "b", "both"))
    counts = dict(zip(names, (both, a - both, b - both, n - a - b + both))) if names else {
        "n_valid": n, "n_tukey": a, "n_lof": b, "n_both": both}
    return out.select(out.columns[0], *(c.alias(name) for name, c in counts.items()))


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, rows flagged by Tukey fences, whole-series LOF, both or
    neither."""
    return _agreement(tk.label(T.readings(spark, data_dir)), series_labels(spark, data_dir),
                      ["n_both", "n_tukey_only", "n_lof_only", "n_neither"])


def detector_agreement_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor type, rows flagged by Tukey fences, by LOF and by both."""
    return _agreement(tk.label(T.readings(spark, data_dir)), series_labels(spark, data_dir),
                      by=sensor_type().alias("sensor_type"))


def _pair_sql(a_sql: str, b_sql: str) -> str:
    """Both labellings of each distinct row, with its number of copies."""
    return f"""
WITH a AS (SELECT seq, sensor_id, ts_ms, value, count(*) AS n, count(*) FILTER (is_outlier) AS fa
           FROM ({a_sql}) GROUP BY ALL),
b AS (SELECT seq, sensor_id, ts_ms, value, count(*) FILTER (is_outlier) AS fb
      FROM ({b_sql}) GROUP BY ALL),
p AS (SELECT * FROM a JOIN b USING (seq, sensor_id, ts_ms, value))
"""


def _tukey_sql() -> str:
    from fleetwatch.plans.tukey import _labels_sql
    return _labels_sql(3.0)


COMPARE_DETECTORS_SQL = _pair_sql(_tukey_sql(), LOF_SCORES_SQL) + """
SELECT sensor_id, sum(least(fa, fb))::BIGINT AS n_both, sum(fa - least(fa, fb))::BIGINT AS n_tukey_only,
       sum(fb - least(fa, fb))::BIGINT AS n_lof_only, sum(n - greatest(fa, fb))::BIGINT AS n_neither
FROM p GROUP BY 1
"""

DETECTOR_AGREEMENT_BY_TYPE_SQL = _pair_sql(_tukey_sql(), LOF_SCORES_SQL) + """
SELECT regexp_extract(sensor_id, '[^/]*$', 0) AS sensor_type, sum(n)::BIGINT AS n_valid,
       sum(fa)::BIGINT AS n_tukey, sum(fb)::BIGINT AS n_lof, sum(least(fa, fb))::BIGINT AS n_both
FROM p GROUP BY 1
"""


def lof_trailing_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window summaries of the trailing-history LOF detector (each hour
    fitted with the E readings before it), in the layout of the warm-up
    detector's summaries, so the two histories can be compared window by
    window."""
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    lab = windowed_labels(spark, data_dir, trailing=True)
    return tk.window_summary(lab, expected, missing="signed")


def detector_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every finite reading with all three detectors, write the labels
    and how many readings per sensor got 0 to 3 votes, and return the readings
    with two votes or more.

    Fences and forecasts are the same for all readings of an hour, so they join
    as small tables; only the neighbour search looks at single readings.
    """
    from fleetwatch.operators import smoothing as SM
    from fleetwatch.plans.forecast import DEFAULT_STREAM_THRESHOLD
    points = SM.hourly_finite(T.readings(spark, data_dir))
    levels = SM.history_forecast(points).select("sensor_id", "ws_ms", "prediction").distinct()
    hours = tk.fences(points).join(levels, ["sensor_id", "ws_ms"]).withColumn("sensor_type", sensor_type())
    types = T.sensor_types(spark, data_dir).select("sensor_type", "stream_threshold")
    hours = hours.join(types, "sensor_type", "left").drop("sensor_type", "n")
    # Joining looks at the readings more than once, so their factors are stored first.
    out_dir = store.run_dir(spark, "detector_vote_job")
    L.lof_factors(points, ["sensor_id"]).write.parquet(f"{out_dir}/factors")
    rows = join_small(spark.read.parquet(f"{out_dir}/factors"), hours, ["sensor_id", "ws_ms"])
    residual = F.abs(F.col("value") - F.col("prediction"))
    limit = F.coalesce("stream_threshold", F.lit(DEFAULT_STREAM_THRESHOLD))
    votes = {"by_tukey": ~F.col("value").between(F.col("lower"), F.col("upper")), "by_lof": L.is_outlier(F.col("lofs")[0]),
             "by_forecast": F.coalesce(residual > limit, F.lit(False))}
    labelled = rows.select("seq", "sensor_id", "ts_ms", "value", *(v.alias(n) for n, v in votes.items())) \
        .withColumn("n_votes", sum(F.col(n).cast("int") for n in votes))
    labelled.write.parquet(f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled")
    labelled.groupBy("sensor_id").agg(*(F.count_if(F.col("n_votes") == n).alias(f"n_{n}") for n in range(4))) \
        .write.parquet(f"{out_dir}/votes")
    return labelled.filter("n_votes >= 2")
