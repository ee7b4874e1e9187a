"""Smoothing forecasts against a direct walk over windows in Python, and
the chunked level fit against the plain recurrence on long made-up series."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from fleetwatch.operators import lof as LOF
from fleetwatch.operators import smoothing as SM
from fleetwatch.plans import forecast as P


def _smooth(ys):
    best = None
    for k in range(1, 40):
        a = k / 20
        lvl, sse = ys[0], 0.0
        for y in ys[1:]:
            e = y - lvl
            sse += e * e
            lvl = lvl + a * e
        if best is None or sse < best[0]:
            best = (sse, lvl)
    return best[1]


def _brute(data_dir, doubling):
    rows = duckdb.connect().execute(f"""
        SELECT seq, sensor_id, ts_ms, value, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws
        FROM read_parquet('{data_dir}/readings.parquet')
        WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
        ORDER BY sensor_id, ts_ms, seq""").fetchall()
    by = {}
    for r in rows:
        by.setdefault(r[1], {}).setdefault(r[4], []).append(r)
    out = []
    for sid, wins in by.items():
        s, level = 0, None
        for ws in sorted(wins):
            w = wins[ws]
            out += [(r[0], r[1], r[2], r[3], 0.0 if level is None else level) for r in w]
            n = len(w)
            if s + n <= 500:
                s = 2 * s + n if doubling else s + n
            else:
                s = 500
                level = _smooth([r[3] for r in w])
    return out


def _same(got, want):
    g, w = sorted(got), sorted(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:4] == b[:4]
        assert math.isclose(a[4], b[4], rel_tol=1e-9, abs_tol=1e-9), (a, b)


@pytest.mark.parametrize("doubling", [True, False])
def test_matches_direct_walk(spark, odd_dir, doubling):
    job = P.smoothing_forecast if doubling else P.smoothing_forecast_count_gate
    _same([tuple(r) for r in job(spark, odd_dir).collect()], _brute(odd_dir, doubling))


def test_chunked_fit_matches_recurrence(spark):
    # Made-up series longer than one chunk, with a level shift and noise.
    rnd = random.Random(7)
    series = {"long": [20 + rnd.gauss(0, 1) + (5 if i > 6000 else 0) for i in range(9000)],
              "short": [rnd.gauss(0, 3) for _ in range(3)], "one": [4.0]}
    rows = [(k, i, v) for k, ys in series.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "g string, j long, value double")
    got = {r.g: r.level for r in SM.fitted_levels(df, ["g"]).collect()}
    for k, ys in series.items():
        assert math.isclose(got[k], _smooth(ys), rel_tol=1e-9, abs_tol=1e-9), k


def test_forecasts_leave_the_task_that_fits_them(spark, monkeypatch):
    """Windows are fitted and forecast in one pass over the rows, also where a chunk starts with one."""
    monkeypatch.setattr(LOF, "_CHUNK_ROWS", 1500)
    rng, hours = random.Random(3), 12
    rows = [(h * 1000 + i, "n/0x1/temp", h * 3_600_000 + i * 3000, float(rng.randrange(40))) for h in range(hours) if h != 5 for i in range(600 + h)]
    out = SM.smoothing_forecast(SM.hourly_finite(spark.createDataFrame(rows, "seq long, sensor_id string, ts_ms long, value double")))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("FlatMapCoGroupsInPandas") < plan.index("Join")
    levels, latest = {}, 0.0
    for h in range(hours):
        levels[h], values = latest, [r[3] for r in rows if r[2] // 3_600_000 == h]
        latest = _smooth(values) if values else latest
    got = {r.seq: r.prediction for r in out.collect()}
    assert len(got) == len(rows)
    assert all(math.isclose(got[r[0]], levels[r[2] // 3_600_000], rel_tol=1e-9) for r in rows)
