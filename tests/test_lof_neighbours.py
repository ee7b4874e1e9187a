"""LOF with several neighbours against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from fleetwatch.operators import lof as L
from fleetwatch.plans import lof as P

SCHEMA = "seq long, sensor_id string, ts_ms long, value double"


def all_pairs_lof(ts, value, neighbours):
    """LOF of time-ordered points from all distances; ties go to the earlier point."""
    n, k = len(ts), min(neighbours, len(ts) - 1)
    if k < 1:
        return np.full(n, np.nan)
    ts, value = np.asarray(ts, float), np.asarray(value, float)
    d = np.sqrt((ts[:, None] - ts) ** 2 + (value[:, None] - value) ** 2)
    np.fill_diagonal(d, np.inf)
    near = np.argsort(d, axis=1, kind="stable")[:, :k]
    own = np.take_along_axis(d, near, 1)
    lrd = 1 / (np.maximum(own[near, -1], own).mean(1) + 1e-10)
    return lrd[near].mean(1) / lrd


def series(seed):
    """Sensors with dense bursts, spikes, equal times, repeated rows and very few points."""
    rnd = np.random.default_rng(seed)
    out = {}
    for s, n in enumerate([1, 2, 3, 4, 6, 40, 400]):
        ts = np.sort(np.cumsum(rnd.choice([0, 1, 3, 50, 1000], n)))
        value = rnd.choice([0.0, 1.0, 20.0, 500.0], n) + rnd.random(n).round(1)
        out[f"n/0x{s}/temp"] = (ts, value)
    ts, value = out["n/0x6/temp"]
    ts[100:140], value[100:140] = ts[100], np.arange(40) * 30.0  # one time, many values
    ts[200:204], value[200:204] = ts[200], value[200]
    out["n/0x6/temp"] = (np.sort(ts), value)
    return out


@pytest.mark.parametrize("neighbours", [1, 2, 5])
def test_list_lof(neighbours):
    for ts, value in series(neighbours).values():
        np.testing.assert_allclose(L.list_lof(ts, value, neighbours), all_pairs_lof(ts, value, neighbours), rtol=1e-9)


def test_series_factors_from_one_search(spark):
    data = series(9)
    rows = [(i, s, int(t), float(v)) for s, (ts, value) in data.items() for i, (t, v) in enumerate(zip(ts, value))]
    points = L.ranked_valid(spark.createDataFrame(rows, SCHEMA))
    got = {(r.sensor_id, r.rk): r.lofs for r in L.lof_factors(points, ["sensor_id"], range(1, 6)).collect()}
    assert len(got) == len(rows)
    for s, (ts, value) in data.items():
        for k in range(1, 6):
            want = all_pairs_lof(ts, value, k)
            mine = [got[s, i + 1] and got[s, i + 1][k - 1] for i in range(len(ts))]
            if len(ts) == 1:
                assert mine == [None]
            else:
                np.testing.assert_allclose(mine, want, rtol=1e-9)


@pytest.mark.parametrize("time_scale", [1.0, 0.001])
def test_long_series_in_stretches(spark, time_scale):
    """Neighbours on the other side of a cut, and some that lie far beyond the next stretches."""
    rnd = np.random.default_rng(4)
    ts, value = np.sort(rnd.integers(0, 3_000_000, 1500)), rnd.random(1500).round(2) * 9
    value[[5, 1490]], value[700] = 90_000.0, -4000.0
    rows = [(i, s, int(t), float(v)) for s, n in (("n/0x1/temp", 1500), ("n/0x2/temp", 60))
            for i, (t, v) in enumerate(zip(ts[:n], value[:n]))]
    points = L.valid_points(spark.createDataFrame(rows, SCHEMA))
    got = {(r.sensor_id, r.seq): r.lofs for r in L.lof_factors(points, ["sensor_id"], [1, 3], time_scale, stretch_rows=100).collect()}
    assert len(got) == len(rows)
    for s, n in (("n/0x1/temp", 1500), ("n/0x2/temp", 60)):
        for i, k in enumerate([1, 3]):
            np.testing.assert_allclose([got[s, j][i] for j in range(n)], all_pairs_lof(ts[:n] * time_scale, value[:n], k), rtol=1e-6)


def test_search_does_not_look_at_all_pairs(monkeypatch):
    """Readings far closer in time than in value, as fast sensors send them."""
    looked_at = []
    root = np.sqrt
    monkeypatch.setattr(L.np, "sqrt", lambda d: looked_at.append(np.size(d)) or root(d))
    value = np.random.default_rng(1).random(20_000) * 1e6
    assert np.isfinite(L.list_lof(np.arange(20_000), value, time_scale=0.001)).all()
    assert sum(looked_at) < 200 * 20_000


def test_sweep(spark, odd_dir):
    sweep = {(r.sensor_id, r.k): (r.n_out, r.n_in) for r in P.lof_neighbour_sweep(spark, odd_dir).collect()}
    by = {}
    for r in spark.read.parquet(f"{odd_dir}/readings.parquet").where("abs(value) < double('Infinity')").collect():
        by.setdefault(r.sensor_id, []).append((r.ts_ms, r.seq, r.value))
    assert set(sweep) == {(s, k) for s in by for k in range(1, 6)}
    for s, rows in by.items():
        rows.sort()
        ts, value = [r[0] for r in rows], [r[2] for r in rows]
        if len(rows) > 700:
            continue  # all pairs take too long
        for k in range(1, 6):
            lof = all_pairs_lof(ts, value, k)
            near_limit = int((np.abs(lof / 1.5 - 1) < 1e-6).sum())
            assert sum(sweep[s, k]) == len(rows) and abs(sweep[s, k][0] - int((lof > 1.5).sum())) <= near_limit


def test_many_lists_at_once_score_like_each_alone():
    rng = np.random.default_rng(3)
    for neighbours, span in [(1, 50), (1, 3_600_000), (3, 100_000)]:
        sizes = rng.integers(1, 400, 30)
        # Made-up readings, some far off or infinite.
        ts = np.concatenate([np.sort(rng.integers(0, span, n)) for n in sizes])
        value = np.round(rng.normal(50, 5, len(ts)), 1)
        value[::97] = -999
        for odd in (50.0, np.inf):
            value[5] = odd
            parts = np.split(np.arange(len(ts)), np.cumsum(sizes)[:-1])
            with np.errstate(all="ignore"):
                alone = np.concatenate([L.list_lof(ts[i], value[i], neighbours) for i in parts])
                together = L.lists_lof(ts, value, sizes, neighbours)
            np.testing.assert_array_equal(together, alone)
