"""Automatic ARIMA: known orders are recovered, forecasts follow a plain recursion, and every
job agrees with the same fit on whole series at hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetwatch.operators import arima as A
from fleetwatch.operators import forecast as FC
from fleetwatch.operators import lof, smoothing
from fleetwatch.plans import arima as P
from fleetwatch.plans import forecast
from tests.compare import duck

HOUR = 3_600_000
SCHEMA = "seq long, sensor_id string, ts_ms long, value double"


def series(ar, d, ma, n, seed=0, mean=0.0):
    """A series made up for the test from a known model."""
    noise, w = np.random.default_rng(seed).normal(size=n + 200), np.zeros(n + 200)
    for t in range(5, n + 200):
        w[t] = noise[t] + sum(a * w[t - 1 - i] for i, a in enumerate(ar)) + sum(m * noise[t - 1 - i] for i, m in enumerate(ma))
    w = w[200:]
    for _ in range(d):
        w = np.cumsum(w)
    return w + mean


KNOWN = [([], 0, []), ([.7], 0, []), ([], 0, [.6]), ([], 1, []), ([.6], 1, []), ([], 1, [-.5]), ([1.1, -.4], 1, [.5, .3]),
         ([.6], 2, []), ([1.2, -.6], 0, [.6])]


@pytest.mark.parametrize("ar, d, ma", KNOWN, ids=[f"{len(a)}{d}{len(m)}" for a, d, m in KNOWN])
def test_known_models_are_recovered(ar, d, ma):
    for unit in (0.001, 1.0, 1000.0):
        model = A.fit_values(series(ar, d, ma, 4000, seed=1, mean=20) * unit)
        assert (model.p, model.d, model.q) == (len(ar), d, len(ma))
        np.testing.assert_allclose(model.ar + model.ma, ar + ma, atol=0.12)


def recursion(model, y, steps):
    """Forecasts by the model's equation, one step after the other."""
    y, d, b = list(y), model.d, model.behind
    w = list(np.diff(y, d))
    noise = [0.0] * (len(b) - 1) + [w[t] - b[0] - sum(b[i] * w[t - i] for i in range(1, len(b))) for t in range(len(b) - 1, len(w))]
    for _ in range(steps):
        w.append(model.c + sum(a * w[-1 - i] for i, a in enumerate(model.ar)) + sum(m * noise[-1 - i] for i, m in enumerate(model.ma)))
        noise.append(0.0)
        y.append(w[-1] + (y[-1] if d else 0) + (y[-1] - y[-2] if d == 2 else 0))
    return y[-steps:]


@pytest.mark.parametrize("ar, d, ma", KNOWN, ids=[f"{len(a)}{d}{len(m)}" for a, d, m in KNOWN])
def test_forecasts_follow_the_equation(ar, d, ma):
    y = series(ar, d, ma, 500, seed=2, mean=7)
    model = A.fit_values(y)
    want = recursion(model, y, 300)
    np.testing.assert_allclose(A.forecast(model, y, 300), want, rtol=1e-7, atol=1e-7)
    np.testing.assert_allclose(A.forecast(model, y, 40, skip=200), want[200:240], rtol=1e-7, atol=1e-7)


def histories(rows, e):
    """Windows of one sensor's ordered (ts, value) rows with the history that each is forecast from."""
    windows, history = {}, []
    for ts, value in rows:
        windows.setdefault(ts // HOUR, []).append(value)
    for hour in sorted(windows):
        w = windows[hour]
        warm = len(history) < e
        if warm:
            history = history + w
        yield hour, w, np.array(history)
        history = (history + w)[-len(history):] if history else []


def readings(data_dir):
    by = {}
    for sensor, ts, value, e in duck(data_dir).execute("""
            SELECT r.sensor_id, ts_ms, value, coalesce(floor(3600000 / s.period_ms), 360)::BIGINT FROM readings r
            LEFT JOIN sensors s USING (sensor_id) WHERE NOT isnan(value) ORDER BY r.sensor_id, ts_ms, seq""").fetchall():
        by.setdefault(sensor, (e, []))[1].append((ts, value))
    return by


def same(got, want):
    """Equal forecasts but for rare near-ties between orders, where rounding decides."""
    assert len(got) == len(want)
    off = sum(not (g is None and math.isnan(w) or g is not None and math.isclose(g, w, rel_tol=1e-5, abs_tol=1e-5)) for g, w in zip(got, want))
    assert off <= 0.01 * len(want), off


def test_rolling_jobs_match_single_fits(spark, week_dir):
    want, models = {}, {}
    for sensor, (e, rows) in readings(week_dir).items():
        for hour, w, history in histories(rows, e):
            models[sensor, hour] = A.fit_values(history)
            want.setdefault(sensor, []).extend(A.forecast(models[sensor, hour], history, len(w)))
    got = {}
    for r in P.rolling_forecast(spark, week_dir).orderBy("ts_ms", "seq").collect():
        got.setdefault(r.sensor_id, []).append(r.prediction)
    assert got.keys() == want.keys()
    for sensor in want:
        same(got[sensor], want[sensor])
    table = P.fit_arima(spark, week_dir).selectExpr("*", "unix_millis(window_start) div 3600000 AS hour").collect()
    assert len(table) == len(models)
    assert sum((r.p, r.d, r.q) != models[r.sensor_id, r.hour][1:4] for r in table) <= 0.01 * len(table)


def test_trained_models_match_single_fits(spark, week_dir):
    once, updated = ({}, {})
    for sensor, (_, rows) in readings(week_dir).items():
        y, n = np.array([v for _, v in rows]), len(rows) * 7 // 10
        if not n:
            continue
        model = A.fit_values(y[:n])
        once[sensor] = list(A.forecast(model, y[:n], len(y) - n))
        hours = np.array([ts // HOUR for ts, _ in rows])
        starts = [i for i in range(n, len(y)) if i == n or hours[i] != hours[i - 1]]
        updated[sensor] = [v for a, b in zip(starts, [*starts[1:], len(y)]) for v in A.forecast(model, y[:a], b - a)]
    for job, want in ((P.holdout_forecast, once), (P.updating_forecast, updated)):
        got = {}
        for r in job(spark, week_dir).orderBy("ts_ms", "seq").collect():
            got.setdefault(r.sensor_id, []).append(r.prediction)
        bad = 0
        for sensor, rows in want.items():
            try:
                same(got.get(sensor, []), rows)
            except AssertionError:
                bad += 1
        assert bad <= 1  # a near-tie between orders may fall either way for a whole sensor


def test_chunks_change_nothing(spark, week_dir, monkeypatch):
    """Sensors that fill many chunks get the same forecasts and labels as in one."""
    jobs = (P.holdout_forecast, P.updating_forecast, P.rolling_forecast)
    ranked = lof.ranked_valid(spark.read.parquet(f"{week_dir}/readings.parquet"))
    expected = ranked.select("sensor_id").distinct().selectExpr("sensor_id", "200L AS E")

    def results():
        frames = [job(spark, week_dir) for job in jobs]
        frames.append(lof.windowed_lof(ranked, lof.warmup_context(ranked, expected), neighbours=2).withColumnRenamed("lof", "prediction"))
        frames.append(smoothing.history_forecast(ranked, 100))
        return [{(r.sensor_id, r.ts_ms, r.seq, r.value): r.prediction for r in f.collect()} for f in frames]

    whole = results()
    monkeypatch.setattr(lof, "_CHUNK_ROWS", 300)
    for one, many in zip(whole, results()):
        assert one.keys() == many.keys()
        off = sum(not (a == b or a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-5) or a != a and b != b))
                  for a, b in ((one[k], many[k]) for k in one))
        assert off <= 0.001 * len(one)


def test_still_and_stepped_series_have_models():
    for y in (np.zeros(300), np.full(300, 1e9), np.repeat([1.0, 2.0], 150), np.r_[np.zeros(299), 1.0], np.arange(300.0), np.arange(300.0) ** 2,
              np.tile([0.0, 1.0], 150), np.r_[np.zeros(150), np.full(150, 1e-160)], np.r_[1e200, np.zeros(299)]):
        with np.errstate(all="ignore"):
            assert np.isfinite(A.forecast(A.fit_values(y), y, 100)).all()


def test_parts_of_a_series_add_up():
    y = series([.6], 1, [.3], 3000)
    cut = [0, 700, 701, 2000, 3000]
    parts = [A.products(y[max(0, a - A.BACK):b], 3000, min(a, A.BACK)) for a, b in zip(cut, cut[1:])]
    np.testing.assert_allclose(sum(parts), A.products(y, 3000), rtol=1e-9)


def test_wild_values_harm_only_histories_that_hold_them(spark):
    y = series([.5], 1, [], 1600) + 20
    rows = [(i, "a/temp", i * 60_000, float(v)) for i, v in enumerate(y)]
    expected = spark.createDataFrame([("a/temp", 60)], "sensor_id string, E long")

    def run(rows, automatic):
        from fleetwatch.operators.lof import ranked_valid
        out = FC.rolling_forecast(ranked_valid(spark.createDataFrame(rows, SCHEMA)), expected, automatic)
        return [r.prediction for r in out.orderBy("seq").collect()]

    for automatic in (True, False):
        calm = run(rows, automatic)
        for wild in (1e7, math.inf):
            changed = run([*rows[:200], (200, "a/temp", 200 * 60_000, wild), *rows[201:]], automatic)
            assert changed[360:] == calm[360:] and (not automatic or all(map(math.isfinite, changed)))


def test_batch_job_counts_every_reading(spark, week_dir):
    summary = P.arima_rolling_job(spark, week_dir)
    labels = forecast.thresholds(*(spark.read.parquet(f"{week_dir}/{t}.parquet") for t in ("readings", "sensor_types")))
    limits = {r.sensor_id: 0.5 if r.batch_threshold is None else r.batch_threshold for r in labels.collect()}
    out = {}
    for r in P.rolling_forecast(spark, week_dir).collect():
        key = r.sensor_id, r.ts_ms // HOUR
        wrong = abs(r.value - r.prediction) > limits[r.sensor_id]
        out[key] = (out.get(key, (0, 0))[0] + wrong, out.get(key, (0, 0))[1] + (not wrong))
    got = {(r.sensor_id, r.h): (r.n_out, r.n_in) for r in summary.selectExpr("*", "unix_millis(window_start) div 3600000 h").collect()}
    assert got == out


def test_series_fitted_together_have_their_own_models():
    rnd = np.random.default_rng(4)
    # Made-up series: short ones, wandering ones, still ones and one with an infinite value.
    lists = [50 + drift * np.cumsum(rnd.normal(size=n)) + rnd.normal(size=n) for n in (0, 1, 5, 30, 150, 400) for drift in (0, 0.2, 1)]
    lists += [np.full(200, 5.0), np.arange(200) * 1.5, np.where(np.arange(200) == 9, np.inf, lists[-1][:200])]
    for values, model in zip(lists, A.fit_lists(lists), strict=True):
        alone = A.fit_values(values)
        assert model[:4] == alone[:4]
        np.testing.assert_allclose([model.c, *model.ar, *model.ma, *model.behind], [alone.c, *alone.ar, *alone.ma, *alone.behind], 1e-6, 1e-7)
