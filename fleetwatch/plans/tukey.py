"""Tukey-fence detection jobs: fences, labels, window summaries and reports.

Readings are labelled against the quartiles of their own sensor's UTC hour
(multiplier 3 unless stated).  Only valid values (neither null nor NaN)
take part; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_finite, node, sensor_type, to_ts
from fleetwatch.operators import tukey as tk
from fleetwatch.operators.windows import with_expected
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

READING_COLS = ["seq", "sensor_id", "ts_ms", "value"]

# SQL building blocks shared by the statements below.
_VALID = "value IS NOT NULL AND NOT isnan(value)"
_HOUR = "ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000"
_E = "coalesce(floor(3600000 / s.period_ms), 360)::BIGINT"


def _interp(p: str) -> str:
    """Percentile ``p`` of the sorted list ``l`` of ``n`` values, interpolated
    between the order statistics around position (n - 1) * p as
    (hi_pos - pos) * lo + (pos - lo_pos) * hi."""
    pos = f"((n - 1) * {p})::DOUBLE"
    lo = f"l[floor({pos})::BIGINT + 1]"
    hi = f"l[ceil({pos})::BIGINT + 1]"
    return (f"CASE WHEN floor({pos}) = ceil({pos}) THEN {lo} "
            f"ELSE (ceil({pos}) - {pos}) * {lo} + ({pos} - floor({pos})) * {hi} END")


# Quartiles of the valid values per sensor and UTC hour.
_QUARTILES = f"""
SELECT sensor_id, ws, n, {_interp('0.25')} AS q1, {_interp('0.75')} AS q3
FROM (SELECT sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, count(*) AS n,
             list(value ORDER BY value) AS l
      FROM readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
"""


def _labels_sql(k: float) -> str:
    return f"""
WITH v AS (SELECT *, {_HOUR} AS ws FROM readings WHERE {_VALID}),
f AS ({_QUARTILES})
SELECT seq, sensor_id, ts_ms, value,
       value < q1 - {k} * (q3 - q1) OR value > q3 + {k} * (q3 - q1) AS is_outlier
FROM v JOIN f USING (sensor_id, ws)
"""


def _summary_sql(labels_sql: str) -> str:
    return f"""
WITH l AS ({labels_sql}),
c AS (SELECT sensor_id, {_HOUR} AS ws, count(*) FILTER (WHERE is_outlier) AS n_out,
             count(*) FILTER (WHERE NOT is_outlier) AS n_in FROM l GROUP BY 1, 2)
SELECT c.sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end,
       n_out::BIGINT AS n_out, n_in::BIGINT AS n_in, abs({_E} - n_out - n_in)::BIGINT AS n_miss
FROM c LEFT JOIN sensors s USING (sensor_id)
"""


def labelled(spark: SparkSession, data_dir: str, k: float = tk.DEFAULT_K) -> DataFrame:
    """Valid readings with ``ws_ms`` and ``is_outlier``."""
    return tk.label(T.readings(spark, data_dir), k)


def tukey_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and fences per sensor and hour."""
    return tk.fences_table(T.readings(spark, data_dir))


TUKEY_FENCES_SQL = f"""
SELECT sensor_id, epoch_ms(ws) AS window_start, n, q1, q3,
       q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM ({_QUARTILES})
"""


def tukey_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading labelled against its hour's fences (k = 3)."""
    return labelled(spark, data_dir).select(*READING_COLS, "is_outlier")


TUKEY_LABELS_SQL = _labels_sql(3.0)


def tukey_labels_k15(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same labels with the textbook multiplier 1.5."""
    return labelled(spark, data_dir, 1.5).select(*READING_COLS, "is_outlier")


TUKEY_LABELS_K15_SQL = _labels_sql(1.5)


def window_summary(spark: SparkSession, data_dir: str, k: float = tk.DEFAULT_K) -> DataFrame:
    readings = T.readings(spark, data_dir)
    sensors = T.sensors(spark, data_dir)
    lab = tk.label(readings, k)
    return tk.window_summary(lab, with_expected(readings.select("sensor_id").distinct(), sensors))


def tukey_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier, inlier and |E - n| missing counts per non-empty hour."""
    return window_summary(spark, data_dir)


TUKEY_WINDOW_SUMMARY_SQL = _summary_sql(_labels_sql(3.0))


def tukey_window_summary_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts over every hour from the first day's midnight to the
    last reading, so outages count as missing readings."""
    readings = T.readings(spark, data_dir)
    sensors = T.sensors(spark, data_dir)
    lab = tk.label(readings)
    exp = with_expected(readings.select("sensor_id").distinct(), sensors)
    return tk.dense_summary(readings, lab, exp)


TUKEY_WINDOW_SUMMARY_DENSE_SQL = f"""
WITH l AS ({_labels_sql(3.0)}),
c AS (SELECT sensor_id, {_HOUR} AS ws, count(*) FILTER (WHERE is_outlier) AS n_out,
             count(*) FILTER (WHERE NOT is_outlier) AS n_in FROM l GROUP BY 1, 2),
sp AS (SELECT sensor_id, min(ts_ms) AS lo, max(ts_ms) AS hi FROM readings GROUP BY 1),
g AS (SELECT sensor_id, unnest(range(lo - ((lo % 86400000) + 86400000) % 86400000,
                                     hi - ((hi % 3600000) + 3600000) % 3600000 + 1, 3600000)) AS ws FROM sp)
SELECT g.sensor_id, epoch_ms(g.ws) AS window_start, epoch_ms(g.ws + 3600000) AS window_end,
       coalesce(n_out, 0)::BIGINT AS n_out, coalesce(n_in, 0)::BIGINT AS n_in,
       abs({_E} - coalesce(n_out, 0) - coalesce(n_in, 0))::BIGINT AS n_miss
FROM g LEFT JOIN c USING (sensor_id, ws) LEFT JOIN sensors s ON s.sensor_id = g.sensor_id
"""


def tukey_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor totals and outlier percentage."""
    return tk.sensor_report(window_summary(spark, data_dir))


TUKEY_SENSOR_REPORT_SQL = f"""
SELECT sensor_id, sum(n_out)::BIGINT AS n_out, sum(n_in)::BIGINT AS n_in, sum(n_miss)::BIGINT AS n_miss,
       100.0 * sum(n_out) / (sum(n_out) + sum(n_in)) AS pct_out
FROM ({TUKEY_WINDOW_SUMMARY_SQL}) GROUP BY 1
"""


def split_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the inliers as a table of their own and returns the outliers."""
    lab = labelled(spark, data_dir)
    out_dir = store.run_dir(spark, "split_outliers")
    (lab.filter(~F.col("is_outlier")).select(*READING_COLS)
     .write.mode("overwrite").parquet(f"{out_dir}/inliers"))
    return lab.filter(F.col("is_outlier")).select(*READING_COLS)


SPLIT_OUTLIERS_SQL = f"SELECT seq, sensor_id, ts_ms, value FROM ({_labels_sql(3.0)}) WHERE is_outlier"


def approx_tukey_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from mergeable quantile sketches instead of exact quartiles."""
    return tk.fences_table(T.readings(spark, data_dir), exact=False)


def outlier_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey outlier rates per sensor type."""
    lab = labelled(spark, data_dir)
    per_sensor = lab.groupBy("sensor_id").agg(
        F.count_if(F.col("is_outlier")).alias("o"), F.count_if(~F.col("is_outlier")).alias("i"))
    out = per_sensor.groupBy(sensor_type("sensor_id").alias("sensor_type")).agg(
        F.count(F.lit(1)).alias("n_sensors"), F.sum("o").alias("n_out"), F.sum("i").alias("n_in"))
    return out.select("sensor_type", "n_sensors", F.col("n_out").cast("long"),
                      F.col("n_in").cast("long"),
                      F.try_divide(F.col("n_out") * 100.0, F.col("n_out") + F.col("n_in"))
                      .alias("pct_out"))


OUTLIER_RATE_BY_TYPE_SQL = f"""
SELECT regexp_extract(sensor_id, '[^/]*$', 0) AS sensor_type, count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (WHERE is_outlier) AS n_out, count(*) FILTER (WHERE NOT is_outlier) AS n_in,
       100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS pct_out
FROM ({_labels_sql(3.0)}) GROUP BY 1
"""


def node_outlier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and hour: which sensor types show Tukey outliers."""
    lab = labelled(spark, data_dir).filter(node("sensor_id").isNotNull())
    per_type = lab.groupBy(node("sensor_id").alias("node"), "ws_ms",
                           sensor_type("sensor_id").alias("t")).agg(
        F.max(F.col("is_outlier").cast("int")).alias("any_out"))
    out = per_type.groupBy("node", "ws_ms").agg(
        F.count(F.lit(1)).alias("n_types"),
        F.array_sort(F.collect_list(F.when(F.col("any_out") == 1, F.col("t")))).alias("types_out"))
    return out.select("node", to_ts("ws_ms").alias("hour_start"), "n_types",
                      F.size("types_out").cast("long").alias("n_types_out"), "types_out")


NODE_OUTLIER_TIMELINE_SQL = f"""
WITH l AS ({_labels_sql(3.0)}),
t AS (SELECT regexp_extract(sensor_id, '([^/]*)/[^/]*$', 1) AS node, {_HOUR} AS ws,
             regexp_extract(sensor_id, '[^/]*$', 0) AS t, bool_or(is_outlier) AS o
      FROM l WHERE strpos(sensor_id, '/') > 0 GROUP BY 1, 2, 3)
SELECT node, epoch_ms(ws) AS hour_start, count(*) AS n_types,
       count(*) FILTER (WHERE o) AS n_types_out,
       coalesce(list_sort(list(t) FILTER (WHERE o)), []::VARCHAR[]) AS types_out
FROM t GROUP BY 1, 2
"""


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per disturbance: consecutive outliers of a sensor with their
    start, end and extremes.  Only finite values take part."""
    labels = f"{store.run_dir(spark, 'outlier_episodes')}/labelled"
    tk.label(T.readings(spark, data_dir).filter(is_finite("value"))).drop("ws_ms").write.parquet(labels)
    return tk.outlier_episodes(spark.read.parquet(labels))


OUTLIER_EPISODES_SQL = f"""
WITH readings AS (SELECT * FROM readings WHERE isfinite(value)),
l AS ({_labels_sql(3.0)}),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS i FROM l),
r AS (SELECT *, i - row_number() OVER (PARTITION BY sensor_id, is_outlier ORDER BY i) AS run FROM n)
SELECT sensor_id, first(seq ORDER BY i) AS first_seq, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
       count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value
FROM r WHERE is_outlier GROUP BY sensor_id, run
"""


# -- the batch job, its file layouts and its stored results -------------------

POINT_SCHEMA = "id STRING, ts_ms BIGINT, value DOUBLE"
WINDOW_SCHEMA = "id STRING, start STRING, stop STRING, n_out BIGINT, n_in BIGINT, n_miss BIGINT"
DEFAULT_PERIOD_MS = 10_000


def tukey_results(spark: SparkSession, data_dir: str, k: float = tk.DEFAULT_K,
                  width_ms: int = 3_600_000) -> tuple[DataFrame, DataFrame]:
    """Labels and window summary, reused from the store when the same input
    files and parameters ran before.

    Quartiles (the fitted part) are stored apart from labels and summaries,
    so a changed ``k`` relabels without recomputing quartiles.
    """
    readings = T.readings(spark, data_dir)
    sensors = T.sensors(spark, data_dir)
    id_r = store.input_identity(spark, readings)
    id_s = store.input_identity(spark, sensors)
    qkey = store.result_key("tukey_quartiles", id_r, {"width_ms": width_ms})
    quart = store.load_or_compute(spark, "tukey_quartiles", qkey,
                                  lambda: tk.quartiles(readings, width_ms))
    params = {"k": k, "width_ms": width_ms, "default_period_ms": DEFAULT_PERIOD_MS}
    lkey = store.result_key("tukey_labels", id_r, params)
    lab = store.load_or_compute(
        spark, "tukey_labels", lkey,
        lambda: tk.label_with(readings, tk.fences_from(quart, k), width_ms))
    skey = store.result_key("tukey_window_summary", [id_r, id_s], params)

    def summarise():
        exp = with_expected(readings.select("sensor_id").distinct(), sensors, width_ms)
        return tk.window_summary(lab, exp, width_ms=width_ms)

    summary = store.load_or_compute(spark, "tukey_window_summary", skey, summarise)
    return lab, summary


def cached_detection_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey window summaries, from the store when they were computed before
    for the same input files and parameters."""
    return tukey_results(spark, data_dir)[1]


CACHED_DETECTION_RESULTS_SQL = TUKEY_WINDOW_SUMMARY_SQL


def write_tukey_layouts(spark: SparkSession, lab: DataFrame, summary: DataFrame,
                        out_dir: str) -> DataFrame:
    """Write inliers, outliers and window summaries per sensor and report
    ``sensor_id, kind, n_rows`` counted from the written files."""
    from fleetwatch.sources import layouts
    layouts.write_points(lab, out_dir)
    layouts.write_windows(summary, out_dir)
    parts = [layouts.count_written(spark, out_dir, "in", False, POINT_SCHEMA)
             .select("sensor_id", F.lit("in").alias("kind"), "n_rows"),
             layouts.count_written(spark, out_dir, "out", False, POINT_SCHEMA)
             .select("sensor_id", F.lit("out").alias("kind"), "n_rows"),
             layouts.count_written(spark, out_dir, "window", True, WINDOW_SCHEMA)
             .select("sensor_id", F.lit("window").alias("kind"), "n_rows")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_result_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Tukey results in the project's layouts; report what was written."""
    readings = T.readings(spark, data_dir)
    lab = tk.label(readings)
    summary = tk.window_summary(lab, with_expected(readings.select("sensor_id").distinct(),
                                                   T.sensors(spark, data_dir)))
    return write_tukey_layouts(spark, lab, summary, store.run_dir(spark, "tukey_layouts"))


WRITE_RESULT_LAYOUTS_SQL = f"""
WITH l AS ({_labels_sql(3.0)}), w AS ({TUKEY_WINDOW_SUMMARY_SQL})
SELECT sensor_id, 'in' AS kind, count(*) AS n_rows FROM l WHERE NOT is_outlier GROUP BY 1
UNION ALL SELECT sensor_id, 'out', count(*) FROM l WHERE is_outlier GROUP BY 1
UNION ALL SELECT sensor_id, 'window', count(*) FROM w GROUP BY 1
"""


def tukey_outlier_job(spark: SparkSession, data_dir: str, k: float = tk.DEFAULT_K) -> DataFrame:
    """The batch Tukey job: label all readings (reusing stored results for
    the same input and parameters), write inliers, outliers and window
    summaries per sensor and the per-sensor report, and return the window
    summary."""
    lab, summary = tukey_results(spark, data_dir, k)
    out_dir = store.run_dir(spark, "tukey_outlier_job")
    write_tukey_layouts(spark, lab, summary, out_dir)
    tk.sensor_report(summary).write.mode("overwrite").option("header", "true").csv(
        f"{out_dir}/report")
    return summary


TUKEY_OUTLIER_JOB_SQL = TUKEY_WINDOW_SUMMARY_SQL
