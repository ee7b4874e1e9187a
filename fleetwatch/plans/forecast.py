"""Forecast-detector jobs: per-type residual thresholds, rolling ARIMA
forecasts per sensor and hourly window, and the outlier labels and window
summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import sensor_type, to_ts
from fleetwatch.operators.joins import join_small
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

# Threshold of the streaming detector for types without settings.
DEFAULT_STREAM_THRESHOLD = 0.5

_TYPE = "regexp_extract(sensor_id, '[^/]*$', 0)"


def thresholds(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """``sensor_id, sensor_type, stream_threshold, batch_threshold`` for every
    reporting sensor; the type matches the settings table exactly (case
    kept), unknown types take the streaming default and no batch threshold.
    The settings table has one row per type, so it is broadcast."""
    ids = readings.select("sensor_id").distinct().withColumn("sensor_type", sensor_type())
    st = F.broadcast(sensor_types.select(
        "sensor_type", F.col("stream_threshold").cast("double").alias("_st"),
        F.col("batch_threshold").cast("double").alias("batch_threshold")))
    out = ids.join(st, "sensor_type", "left")
    return out.select("sensor_id", "sensor_type",
                      F.coalesce("_st", F.lit(DEFAULT_STREAM_THRESHOLD)).alias("stream_threshold"),
                      "batch_threshold")


def sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming and batch residual thresholds of every reporting sensor."""
    return thresholds(T.readings(spark, data_dir), T.sensor_types(spark, data_dir))


SENSOR_THRESHOLDS_SQL = f"""
SELECT r.sensor_id, r.t AS sensor_type, coalesce(st.stream_threshold, 0.5) AS stream_threshold,
       st.batch_threshold
FROM (SELECT DISTINCT sensor_id, {_TYPE} AS t FROM readings) r
LEFT JOIN sensor_types st ON st.sensor_type = r.t
"""


# --- rolling forecasts --------------------------------------------------------

_VALID = "value IS NOT NULL AND NOT isnan(value)"
_HOUR = "ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000"

# Valid rows ranked per sensor, their hour and the sensor's E.
_RANKED = f"""
v AS (SELECT seq, r.sensor_id, ts_ms, value, {_HOUR} AS ws,
             row_number() OVER (PARTITION BY r.sensor_id ORDER BY ts_ms, seq) AS rk,
             coalesce(floor(3600000 / s.period_ms), 360)::BIGINT AS e
      FROM readings r LEFT JOIN sensors s USING (sensor_id) WHERE {_VALID})
"""

# The fitted history of every window as tape positions, and the tape.
_HISTORY = f"""
WITH {_RANKED},
w AS (SELECT sensor_id, ws, count(*) AS n, min(rk) AS a, any_value(e) AS e FROM v GROUP BY 1, 2),
w2 AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY sensor_id ORDER BY ws
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c FROM w),
w3 AS (SELECT *, c < e AS warm FROM w2),
w4 AS (SELECT *, coalesce(sum(CASE WHEN warm THEN 2 * n ELSE n END) OVER (PARTITION BY sensor_id ORDER BY ws
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p,
              CASE WHEN warm THEN c + n
                   ELSE sum(CASE WHEN warm THEN n ELSE 0 END) OVER (PARTITION BY sensor_id) END AS m
       FROM w3),
w5 AS (SELECT *, CASE WHEN warm THEN p + n - 1 ELSE p - 1 END AS he FROM w4),
t AS (SELECT v.sensor_id, w5.p + v.rk - w5.a + k.k * w5.n AS pos, v.value
      FROM v JOIN w5 USING (sensor_id, ws) JOIN (SELECT unnest([0, 1]) AS k) k ON k.k = 0 OR w5.warm),
h AS (SELECT w5.sensor_id, w5.ws, t.pos, t.value,
             t.value - lag(t.value) OVER (PARTITION BY w5.sensor_id, w5.ws ORDER BY t.pos) AS d
      FROM w5 JOIN t ON t.sensor_id = w5.sensor_id AND t.pos BETWEEN w5.he - w5.m + 1 AND w5.he),
h2 AS (SELECT *, lag(d) OVER (PARTITION BY sensor_id, ws ORDER BY pos) AS dp FROM h),
fit AS (SELECT sensor_id, ws, arg_max(value, pos) AS y_m, coalesce(arg_max(d, pos), 0) AS d_m,
               coalesce(sum(d * dp) / nullif(sum(dp * dp), 0), 0) AS phi
        FROM h2 GROUP BY 1, 2),
steps AS (SELECT v.*, v.rk - w5.a + 1 AS step, fit.y_m, fit.d_m, fit.phi
          FROM v JOIN w5 USING (sensor_id, ws) LEFT JOIN fit USING (sensor_id, ws))
"""

ROLLING_FORECAST_NAIVE_SQL = _HISTORY + """
SELECT seq, sensor_id, ts_ms, value, y_m AS prediction FROM steps
"""

ROLLING_FORECAST_AR1_SQL = _HISTORY + """
SELECT seq, sensor_id, ts_ms, value,
       y_m + d_m * sum(pow(phi, step)) OVER (PARTITION BY sensor_id, ws ORDER BY step) AS prediction
FROM steps
"""

_NAIVE_LABELS = _HISTORY + f""",
lab AS (SELECT s.seq, s.sensor_id, s.ts_ms, s.value, s.ws, s.y_m AS prediction,
               coalesce(st.batch_threshold, 0.5) AS threshold
        FROM steps s LEFT JOIN sensor_types st ON st.sensor_type = regexp_extract(s.sensor_id, '[^/]*$', 0))
"""

FORECAST_OUTLIERS_NAIVE_SQL = _NAIVE_LABELS + """
SELECT seq, sensor_id, ts_ms, value, prediction, threshold, abs(value - prediction) > threshold AS is_outlier
FROM lab
"""

FORECAST_WINDOW_SUMMARY_NAIVE_SQL = _NAIVE_LABELS + """
SELECT l.sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end,
       count(*) FILTER (abs(value - prediction) > threshold) AS n_out,
       count(*) FILTER (NOT abs(value - prediction) > threshold) AS n_in,
       abs(any_value(coalesce(floor(3600000 / s.period_ms), 360))::BIGINT - count(*))::BIGINT AS n_miss
FROM lab l LEFT JOIN sensors s USING (sensor_id) GROUP BY l.sensor_id, ws
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT seq, sensor_id, ts_ms, value, rk AS row_no,
       CASE WHEN rk <= floor(0.7 * count(*) OVER (PARTITION BY sensor_id)) THEN 'train' ELSE 'test' END AS part
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS rk
      FROM readings WHERE {_VALID})
"""

ALIGN_FORECASTS_SQL = f"""
SELECT seq, sensor_id, ts_ms, epoch_ms(ws) AS window_start, step, step * 1.0 AS prediction
FROM (SELECT *, {_HOUR} AS ws,
             row_number() OVER (PARTITION BY sensor_id, {_HOUR} ORDER BY ts_ms, seq) AS step
      FROM readings WHERE {_VALID})
"""


def rolling(spark: SparkSession, data_dir: str, order: str) -> DataFrame:
    """Rolling forecasts of all valid readings: ``naive`` or ``ar1``."""
    from fleetwatch.operators import forecast as FC
    from fleetwatch.operators import lof as L
    from fleetwatch.operators import tukey as tk
    from fleetwatch.operators.windows import with_expected
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    if order == "naive":
        valid = tk.with_window(tk.valid_readings(readings)).select("seq", "sensor_id", "ts_ms", "value", "ws_ms")
        return FC.naive_forecast(valid, expected)
    return FC.rolling_forecast(L.hourly_points(readings), expected, automatic=False).drop("rk")


def rolling_forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling (0,1,0) forecast: every row of a window gets the last value
    of the window's fitted history."""
    return rolling(spark, data_dir, "naive").drop("ws_ms")


def rolling_forecast_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling (1,1,0) forecast fitted by conditional least squares."""
    return rolling(spark, data_dir, "ar1").drop("ws_ms")


def naive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetwatch.operators import forecast as FC
    f = rolling(spark, data_dir, "naive")
    th = thresholds(T.readings(spark, data_dir), T.sensor_types(spark, data_dir))
    return FC.label_residuals(f, th, "batch_threshold")


def forecast_outliers_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose residual against the rolling (0,1,0) forecast exceeds
    their type's batch threshold."""
    return naive_labels(spark, data_dir).select("seq", "sensor_id", "ts_ms", "value", "prediction",
                                                "threshold", "is_outlier")


def forecast_window_summary_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier, inlier and missing counts per sensor and hour of the
    rolling (0,1,0) forecast detector."""
    from fleetwatch.operators import tukey as tk
    from fleetwatch.operators.windows import with_expected
    lab = naive_labels(spark, data_dir)
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    return tk.window_summary(lab, expected)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading 70 percent of each sensor's valid rows as ``train``, the rest
    as ``test``."""
    from fleetwatch.operators import lof as L
    ranked = L.ranked_valid(T.readings(spark, data_dir))
    n = ranked.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    out = join_small(ranked, n, ["sensor_id"])
    # floor(0.7 n) in integers, so that 0.7 n is never rounded below a whole number.
    part = F.when(F.col("rk") <= F.expr("(_n * 7) div 10"), "train").otherwise("test")
    return out.select("seq", "sensor_id", "ts_ms", "value", F.col("rk").alias("row_no"),
                      part.alias("part"))


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th valid row of each sensor hour takes that hour's i-th
    forecast step.  The forecast table (steps 1..n per window, forecast
    ``step``) is built from the readings and joined on window and step."""
    from fleetwatch.operators import lof as L
    ranked = L.ranked_valid(T.readings(spark, data_dir))
    win = ranked.groupBy("sensor_id", "ws_ms").agg(F.min("rk").alias("_a"),
                                                   F.count(F.lit(1)).alias("_n"))
    steps = win.select("sensor_id", "ws_ms", F.explode(F.sequence(F.lit(1).cast("long"),
                                                                  F.col("_n"))).alias("step"))
    table = steps.withColumn("prediction", F.col("step") * 1.0)
    rows = ranked.join(win.select("sensor_id", "ws_ms", "_a"), ["sensor_id", "ws_ms"]).withColumn(
        "step", F.col("rk") - F.col("_a") + 1)
    out = rows.join(table, ["sensor_id", "ws_ms", "step"])
    return out.select("seq", "sensor_id", "ts_ms", to_ts("ws_ms").alias("window_start"), "step",
                      "prediction")


# --- smoothing forecast (batch twin of the streaming detector) ----------------

def smoothing(spark: SparkSession, data_dir: str, doubling: bool = True) -> DataFrame:
    from fleetwatch.operators import smoothing as SM
    return SM.smoothing_forecast(SM.hourly_finite(T.readings(spark, data_dir)), doubling)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour, the forecast of the level fitted on the
    previous window, with a cold start of 0 and a doubling warm-up gate."""
    return smoothing(spark, data_dir).select("seq", "sensor_id", "ts_ms", "value", "prediction")


def smoothing_forecast_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothing forecast whose warm-up gate counts rows once."""
    return smoothing(spark, data_dir, doubling=False).select("seq", "sensor_id", "ts_ms", "value",
                                                             "prediction")


def smoothing_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers and inliers per sensor and hour of the smoothing forecast
    against the streaming thresholds, with absolute missing counts."""
    from fleetwatch.operators import forecast as FC
    from fleetwatch.operators import tukey as tk
    from fleetwatch.operators.windows import with_expected
    readings = T.readings(spark, data_dir)
    th = thresholds(readings, T.sensor_types(spark, data_dir))
    lab = FC.label_residuals(smoothing(spark, data_dir), th, "stream_threshold")
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    return tk.window_summary(lab, expected)


def history_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite readings with ``ws_ms``, ``prediction``, ``threshold`` and
    ``is_outlier`` of the detector trained on the last 500 readings."""
    from fleetwatch.operators import smoothing as SM
    types = T.sensor_types(spark, data_dir).select("sensor_type", F.col("stream_threshold").alias("_t"))
    rows = SM.history_forecast(SM.hourly_finite(T.readings(spark, data_dir)))
    rows = join_small(rows.withColumn("sensor_type", sensor_type()), types, ["sensor_type"], "left")
    rows = rows.withColumn("threshold", F.coalesce("_t", F.lit(0.5)))
    return rows.select("seq", "sensor_id", "ts_ms", "value", "ws_ms", "prediction", "threshold",
                       (F.abs(F.col("value") - F.col("prediction")) > F.col("threshold")).alias("is_outlier"))


def history_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector trained on each sensor's last 500 readings: write the labelled
    readings and the outliers and inliers of every sensor hour, and return the
    readings.  Those before the first model stay unlabelled."""
    out_dir = store.run_dir(spark, "history_forecast_job")
    history_labels(spark, data_dir).write.parquet(f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled")
    labelled.groupBy("sensor_id", to_ts("ws_ms").alias("window_start")).agg(
        F.count_if("is_outlier").alias("n_out"), F.count_if(~F.col("is_outlier")).alias("n_in")) \
        .write.parquet(f"{out_dir}/windows")
    return labelled.drop("ws_ms")
