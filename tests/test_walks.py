"""The per-sensor window walks (LOF warm-up history, smoothing refit gate)
against plain Python loops over random window sizes, empty windows and
preset states included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch.operators import lof as L
from fleetwatch.operators import smoothing as SM

HOUR = 3_600_000


def _random_windows(seed: int, sensors: int = 6, hours: int = 120, empty: bool = True):
    rng = random.Random(seed)
    out = []
    for s in range(sensors):
        sizes = [0, 1, 2, 3, 40, 200, 360, 499, 500, 501, 900]
        for i in range(hours):
            n = rng.choice(sizes)
            if n == 0 and not empty:
                continue
            out.append((f"n{s}/temp", i * HOUR, n))
    return out


def _gate_loop(sizes, s0, doubling):
    s, fits = s0, []
    for n in sizes:
        fit = s + n > SM.GATE_ROWS
        fits.append(fit)
        s = SM.GATE_ROWS if fit else (2 * s + n if doubling else s + n)
    return fits, s


@pytest.mark.parametrize("doubling", [True, False])
def test_gate_walk_matches_loop(spark, doubling):
    rows = _random_windows(7 if doubling else 11)
    windows = spark.createDataFrame(rows, "sensor_id string, ws_ms long, n long")
    starts = {f"n{s}/temp": v for s, v in enumerate([0, 499, 500, 1000, 250])}
    init = spark.createDataFrame(list(starts.items()), "sensor_id string, s long")
    w, final = SM.gate_walk(windows, doubling, init)
    got = {(r.sensor_id, r.ws_ms): r.fit for r in w.collect()}
    got_s = {r.sensor_id: r.s for r in final.collect()}
    by_sensor = {}
    for sid, ws, n in rows:
        by_sensor.setdefault(sid, []).append((ws, n))
    for sid, items in by_sensor.items():
        items.sort()
        fits, s = _gate_loop([n for _, n in items], starts.get(sid, 0), doubling)
        assert [got[(sid, ws)] for ws, _ in items] == fits, sid
        assert got_s[sid] == s, sid


def _warmup_loop(sizes, e):
    h, out = 0, []
    for n in sizes:
        warm = h + n < e
        if warm:
            h += n
        out.append((h, warm))
    return out


def test_warmup_history_matches_loop(spark):
    rows = _random_windows(3, empty=False)
    e = {f"n{s}/temp": v for s, v in enumerate([360, 1, 2, 1000, 5000, 40])}
    ranked = spark.createDataFrame(
        [(sid, ws, n) for sid, ws, n in rows], "sensor_id string, ws_ms long, n long")
    # One row per reading, ranked within the sensor: rk 1.. in window order.
    ranked = ranked.select("sensor_id", "ws_ms", F.explode(F.sequence(F.lit(1), "n")).alias("j"))
    ranked = ranked.withColumn("ts_ms", F.col("ws_ms") + F.col("j")).withColumn(
        "rk", F.row_number().over(
            Window.partitionBy("sensor_id").orderBy("ts_ms")).cast("long"))
    expected = spark.createDataFrame(list(e.items()), "sensor_id string, E long")
    ctx = {(r.sensor_id, r.ws_ms): (r.h, r.warmup)
           for r in L.warmup_context(ranked, expected).collect()}
    by_sensor = {}
    for sid, ws, n in rows:
        by_sensor.setdefault(sid, []).append((ws, n))
    for sid, items in by_sensor.items():
        items.sort()
        want = _warmup_loop([n for _, n in items], e[sid])
        assert [ctx[(sid, ws)] for ws, _ in items] == want, sid
