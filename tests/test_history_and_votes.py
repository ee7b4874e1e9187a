"""The detector trained on the last readings against a plain loop, votes of all detectors, and signal strength."""

from __future__ import annotations

import math
from collections import Counter

from fleetwatch.plans import forecast, lof, profiling, tukey
from tests.compare import assert_same, duck
from tests.test_smoothing_plans import _smooth


def test_history_forecast(spark, odd_dir):
    con = duck(odd_dir)
    limits = dict(con.execute("SELECT sensor_type, stream_threshold FROM sensor_types").fetchall())
    by = {}
    for row in con.execute("SELECT sensor_id, ts_ms, seq, value FROM readings WHERE isfinite(value) ORDER BY 1, 2, 3").fetchall():
        by.setdefault(row[0], []).append(row)
    want = Counter()
    for sensor, rows in by.items():
        limit, hour = limits.get(sensor.rsplit("/", 1)[-1], 0.5), None
        for i, (_, ts, seq, value) in enumerate(rows):
            if ts // 3_600_000 != hour:
                hour, level = ts // 3_600_000, _smooth([r[3] for r in rows[i - 500:i]]) if i > 500 else None
            want[seq, sensor, ts, value, level is None or round(level, 6), limit,
                 None if level is None else abs(value - level) > limit] += 1
    got = Counter((r.seq, r.sensor_id, r.ts_ms, r.value, r.prediction is None or round(r.prediction, 6), r.threshold, r.is_outlier)
                  for r in forecast.history_forecast_job(spark, odd_dir).collect())
    # A level may round to either side of its sixth digit.
    assert sum((got - want).values()) <= 0.001 * sum(want.values()) and sum(got.values()) == sum(want.values())


def test_votes(spark, odd_dir):
    key = lambda r: (r.seq, r.sensor_id, r.ts_ms, r.value)
    finite = lambda rows: [r for r in rows if math.isfinite(r.value)]
    votes = Counter()
    for rows in (tukey.tukey_labels(spark, odd_dir), lof.lof_scores(spark, odd_dir), forecast.history_forecast_job(spark, odd_dir)):
        votes.update({key(r) for r in finite(rows.filter("is_outlier").collect())})
    got = lof.detector_vote_job(spark, odd_dir).collect()
    assert {key(r): r.n_votes for r in got} == {k: n for k, n in votes.items() if n >= 2}
    assert all(r.by_tukey + r.by_lof + r.by_forecast == r.n_votes for r in got) and len(got) > 10


def test_signal_reception(spark, odd_dir):
    assert_same(profiling.signal_reception_effect(spark, odd_dir), duck(odd_dir), profiling.SIGNAL_RECEPTION_EFFECT_SQL)
