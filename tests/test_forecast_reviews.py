"""Reports on forecast errors against plain sums over the forecasts themselves."""

from __future__ import annotations

import math

import numpy as np

from fleetwatch.plans import arima as P


def residuals(rows):
    return [0.0 if abs(r.value - r.prediction) < 1e-9 else abs(r.value - r.prediction) for r in rows]


def test_accuracy_of_three_ways(spark, week_dir):
    by = {}
    for name, job in (("once", P.holdout_forecast), ("updated", P.updating_forecast), ("refitted", P.rolling_forecast)):
        for r in job(spark, week_dir).orderBy("ts_ms", "seq").collect():
            by.setdefault(r.sensor_id, {}).setdefault(name, []).append(r)
    got = {r.sensor_id: r for r in P.forecast_accuracy_job(spark, week_dir).collect()}
    assert got.keys() == {s for s, ways in by.items() if "once" in ways and len(ways["refitted"]) >= 2}
    for sensor, row in got.items():
        n = len(by[sensor]["once"])
        want = {name: np.mean(residuals(rows[-n:])) for name, rows in by[sensor].items()}
        assert row.n_test == n
        for name, error in want.items():
            assert math.isclose(row[f"mae_{name}"], error, rel_tol=1e-6, abs_tol=1e-9), (sensor, name)
        assert row[f"mae_{row.best}"] <= 1.000001 * min(row.mae_once, row.mae_updated, row.mae_refitted)


def test_residual_percentiles(spark, week_dir):
    by = {}
    for r in P.rolling_forecast(spark, week_dir).filter("instr(sensor_id, '/') > 0 AND prediction IS NOT NULL").collect():
        by.setdefault(r.sensor_id.rsplit("/", 1)[-1], []).extend(residuals([r]))
    limits = {r.sensor_type: r.batch_threshold for r in spark.read.parquet(f"{week_dir}/sensor_types.parquet").collect()}
    got = {r.sensor_type: r for r in P.threshold_calibration_job(spark, week_dir).collect()}
    assert got.keys() == by.keys()
    for kind, row in got.items():
        size, limit = np.array(by[kind]), limits.get(kind)
        assert (row.n, row.threshold) == (len(size), limit)
        np.testing.assert_allclose([row.p95, row.p99, row.p999], np.quantile(size, [0.95, 0.99, 0.999]), rtol=1e-6, atol=1e-9)
        assert (row.pct_out is None) == (limit is None)
        assert limit is None or math.isclose(row.pct_out, 100 * np.mean(size > limit), rel_tol=1e-3, abs_tol=1e-6)
