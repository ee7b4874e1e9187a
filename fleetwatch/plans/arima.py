"""Automatic ARIMA jobs: model tables, hold-out, updating and rolling
forecasts, and the batch ARIMA outlier job.

Orders are chosen per fitted stretch, with p and q up to 5 and d up to 2 (see
``operators/arima.py``).  The rolling forecast refits before every hourly
window on the same warm-up history as the fixed-order rolling forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_finite, sensor_type, to_ts
from fleetwatch.operators import forecast as FC
from fleetwatch.operators import lof as L
from fleetwatch.operators import tukey as tk
from fleetwatch.operators.joins import join_small
from fleetwatch.operators.series import with_row_number
from fleetwatch.operators.windows import with_expected
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

TRAIN_SHARE_TENTHS = 7


def _points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = T.readings(spark, data_dir)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    return L.hourly_points(readings), expected


def fit_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: order, coefficients, noise variance and criterion of
    the automatic fit before every sensor hour."""
    models = FC.window_models(*_points(spark, data_dir))
    return models.select("sensor_id", to_ts("ws_ms").alias("window_start"), F.col("n").alias("n_fit"), "p", "d", "q", "c",
                         "ar", "ma", "sigma2", "bic")


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading with the forecast of the model chosen and fitted
    on its window's history."""
    return FC.rolling_forecast(*_points(spark, data_dir)).drop("ws_ms", "rk")


def _trained(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid readings, and one model per sensor from the first 70 percent of them."""
    points, _ = _points(spark, data_dir)
    finite = F.when(is_finite("value"), F.col("value"))
    sensors = points.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.min_by(finite, F.when(
        finite.isNotNull(), F.struct("ts_ms", "seq"))), F.lit(0.0)).alias("offset"))
    sensors = sensors.withColumn("n_train", F.expr(f"(n * {TRAIN_SHARE_TENTHS}) div 10")).filter("n_train > 0")
    return points, FC.training_models(points, sensors).checkpoint(eager=True)


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One automatic fit per sensor on its first 70 percent of valid
    readings, forecasting every remaining reading (step 1, 2, ...)."""
    return FC.fixed_forecast(*_trained(spark, data_dir), updating=False).drop("ws_ms", "rk")


def updating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients fitted once on the training part; each hourly window of
    the test part is forecast from the observations before it, which are
    taken in without refitting."""
    out = FC.fixed_forecast(*_trained(spark, data_dir), updating=True)
    return out.select("seq", "sensor_id", "ts_ms", "value", to_ts("ws_ms").alias("window_start"), "step", "p", "d", "q",
                      "prediction")


def rolling_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling automatic forecasts with ``ws_ms`` and position ``rk``, computed
    once per input, so that jobs can judge them anew without refitting."""
    ident = (store.input_identity(spark, T.readings(spark, data_dir))
             + store.input_identity(spark, T.sensors(spark, data_dir)))
    return store.load_or_compute(spark, "arima_forecasts", store.result_key("arima_forecasts", ident, {"v": 4}),
                                 lambda: FC.rolling_forecast(*_points(spark, data_dir)))


def _residual() -> Column:
    """Distance of a value from its forecast; rounding errors count as none."""
    size = F.abs(F.col("value") - F.col("prediction"))
    return F.when(size < 1e-9, 0.0).otherwise(size)


def forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per sensor of three ways to forecast its test
    readings: from one fit, from one fit that takes in new readings, and from
    hourly refits.  ``best`` is the first way whose error is the smallest, or
    equal to it but for rounding."""
    points, models = _trained(spark, data_dir)
    refitted = join_small(rolling_results(spark, data_dir), models.select("sensor_id", F.col("n").alias("_n")), ["sensor_id"])
    ways = {"once": FC.fixed_forecast(points, models, updating=False),
            "updated": FC.fixed_forecast(points, models, updating=True), "refitted": refitted.filter("rk > _n")}
    out = None
    for name, rows in ways.items():
        errors = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_test"), F.avg(_residual()).alias(f"mae_{name}"))
        out = errors if out is None else out.join(errors.drop("n_test"), "sensor_id")
    least = F.least(*(f"mae_{name}" for name in ways)) * 1.000001
    best = F.coalesce(*(F.when(F.col(f"mae_{name}") <= least, F.lit(name)) for name in ways))
    return out.withColumn("best", best)


def threshold_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large the rolling forecast's residuals are per sensor type, and what
    share of them exceeds today's threshold.

    Residuals are numbered in order of size, block by block, so the percentiles
    are exact without bringing a type's residuals together."""
    rows = rolling_results(spark, data_dir).filter("instr(sensor_id, '/') > 0 AND prediction IS NOT NULL")
    types = T.sensor_types(spark, data_dir).select("sensor_type", F.col("batch_threshold").cast("double").alias("threshold"))
    rows = join_small(rows.select(sensor_type().alias("sensor_type"), _residual().alias("size")), types, ["sensor_type"], "left")
    counts = rows.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("n"), F.max("threshold").alias("threshold"),
        (F.count_if(F.col("size") > F.col("threshold")) * 100.0 / F.count(F.lit(1))).alias("pct_out"))
    shares = {"p95": 0.95, "p99": 0.99, "p999": 0.999}
    numbered = join_small(with_row_number(rows.select("sensor_type", "size"), ["sensor_type"], ["size"], "i"),
                          counts.select("sensor_type", "n"), ["sensor_type"])
    found = []
    for name, share in shares.items():
        # The value at position (n - 1) * share, between the two around it.
        away = F.abs(F.col("i") - 1 - (F.col("n") - 1) * share)
        found.append(F.sum(F.when(away < 1, F.col("size") * (1 - away))).alias(name))
    found = numbered.groupBy("sensor_type").agg(*found)
    return counts.join(found, "sensor_type").select(
        "sensor_type", "n", "threshold", F.when(F.col("threshold").isNotNull(), F.col("pct_out")).alias("pct_out"), *shares)


def arima_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ARIMA outlier detection: rolling automatic forecasts (stored
    once per input, so thresholds can change without refitting), residuals
    flagged against the batch threshold of the type (0.5 by default),
    labelled rows, window summaries and the per-sensor report written per
    sensor; returns the window summary."""
    from fleetwatch.plans.forecast import thresholds
    from fleetwatch.sources import layouts
    readings = T.readings(spark, data_dir)
    preds = rolling_results(spark, data_dir)
    th = thresholds(readings, T.sensor_types(spark, data_dir))
    lab = FC.label_residuals(preds, th, "batch_threshold").checkpoint(eager=True)
    expected = with_expected(readings.select("sensor_id").distinct(), T.sensors(spark, data_dir))
    summary = tk.window_summary(lab, expected).checkpoint(eager=True)
    out_dir = store.run_dir(spark, "arima_rolling_job")
    layouts.write_labelled(lab, out_dir, "labelled")
    layouts.write_windows(summary, out_dir)
    tk.sensor_report(summary).write.option("header", "true").csv(f"{out_dir}/report")
    return summary
