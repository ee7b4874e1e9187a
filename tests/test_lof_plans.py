"""LOF jobs against brute-force versions: all-pairs SQL for whole series,
and a direct walk over windows in numpy for the windowed detectors."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from fleetwatch.plans import lof as P
from tests.compare import assert_same, duck

CASES = [
    (P.lof_scores, P.LOF_SCORES_SQL),
    (P.lof_scores_time_scaled, P.LOF_SCORES_TIME_SCALED_SQL),
    (P.lof_series_job, P.LOF_SERIES_JOB_SQL),
    (P.lof_trailing_context, P.LOF_TRAILING_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def _lof_k1(ts, v, seq):
    """LOF with one neighbour over a list of entries, all pairs."""
    m = len(ts)
    if m < 2:
        return [None] * m
    t = ts.astype(np.float64)
    dt = t[:, None] - t[None, :]
    dv = v[:, None] - v[None, :]
    d = np.sqrt(dt * dt + dv * dv)
    np.fill_diagonal(d, np.inf)
    nn = np.empty(m, dtype=np.int64)
    for i in range(m):
        cand = np.flatnonzero(d[i] == d[i].min())
        nn[i] = cand[np.lexsort((seq[cand], ts[cand]))[0]]
    kd = d[np.arange(m), nn]
    lrd = 1.0 / (np.maximum(kd[nn], kd) + 1e-10)
    return list(lrd[nn] / lrd)


def _brute_windowed(data_dir, trailing):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT r.sensor_id, seq, ts_ms, value, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws,
               coalesce(floor(3600000 / s.period_ms), 360)::BIGINT AS e
        FROM read_parquet('{data_dir}/readings.parquet') r
        LEFT JOIN read_parquet('{data_dir}/sensors.parquet') s USING (sensor_id)
        WHERE value IS NOT NULL AND NOT isnan(value)
        ORDER BY r.sensor_id, ts_ms, seq""").fetchall()
    out = []
    by_sensor = {}
    for r in rows:
        by_sensor.setdefault(r[0], []).append(r)
    for sid, rs in by_sensor.items():
        e = rs[0][5]
        windows = {}
        for r in rs:
            windows.setdefault(r[4], []).append(r)
        hist = []
        done = []
        for ws in sorted(windows):
            w = windows[ws]
            if trailing:
                fit = done[-e:] + w if e > 0 else list(w)
            else:
                if len(hist) + len(w) < e:
                    hist = hist + w
                fit = hist + w
            arr = np.array([(x[2], x[3], x[1]) for x in fit], dtype=object)
            scores = _lof_k1(np.array(arr[:, 0], dtype=np.int64), np.array(arr[:, 1], dtype=float),
                             np.array(arr[:, 2], dtype=np.int64))
            for x, s in zip(w, scores[len(fit) - len(w):]):
                out.append((x[1], sid, x[2], x[3], s, bool(s is not None and s > 1.5)))
            if not trailing:
                hist = fit[len(fit) - len(hist):] if hist else []
            done.extend(w)
    return out


def _compare(got, want):
    key = lambda r: (r[1], r[2], r[0], r[3], -1 if r[4] is None else r[4])
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w)
    bad = 0
    for a, b in zip(g, w):
        assert a[:4] == b[:4] or (math.isnan(a[3]) and math.isnan(b[3]))
        if a[4] is None or b[4] is None:
            assert a[4] is None and b[4] is None, (a, b)
        elif not math.isclose(a[4], b[4], rel_tol=1e-6, abs_tol=1e-9):
            bad += 1
    assert bad == 0, bad


@pytest.mark.parametrize("trailing", [False, True])
def test_windowed_matches_brute_force(spark, odd_dir, trailing):
    job = P.lof_windowed_trailing if trailing else P.lof_windowed_labels
    got = [tuple(r) for r in job(spark, odd_dir).collect()]
    _compare(got, _brute_windowed(odd_dir, trailing))


def test_window_summary_adds_up(spark, odd_dir):
    lab = P.lof_windowed_labels(spark, odd_dir)
    rep = P.lof_window_sensor_report(spark, odd_dir)
    n = lab.groupBy("sensor_id").count()
    joined = rep.join(n, "sensor_id")
    assert joined.filter("n_out + n_in != count").count() == 0
    assert rep.count() == n.count()


@pytest.mark.parametrize("job,sql", [(P.compare_detectors, P.COMPARE_DETECTORS_SQL),
                                     (P.detector_agreement_by_type,
                                      P.DETECTOR_AGREEMENT_BY_TYPE_SQL)],
                         ids=["compare_detectors", "detector_agreement_by_type"])
def test_comparisons_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_compare_lof_runs_adds_up(spark, odd_dir):
    got = P.compare_lof_runs(spark, odd_dir)
    n = P.lof_scores(spark, odd_dir).groupBy("sensor_id").count()
    bad = got.join(n, "sensor_id").filter(
        "n_both + n_window_only + n_series_only + n_neither != count")
    assert bad.count() == 0 and got.count() == n.count()


def test_trailing_summary_counts_every_labelled_row(spark, odd_dir):
    summ = P.lof_trailing_window_summary(spark, odd_dir)
    lab = P.lof_windowed_trailing(spark, odd_dir)
    tot = summ.selectExpr("sum(n_out) AS o", "sum(n_in) AS i").first()
    assert tot.o == lab.filter("is_outlier").count()
    assert tot.i == lab.filter("NOT is_outlier").count()
