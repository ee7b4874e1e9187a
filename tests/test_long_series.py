"""Steps over series that are too long for one task, or that have very many hours."""

from __future__ import annotations

import random

from fleetwatch.operators import cleaning
from fleetwatch.operators import tukey as tk

SCHEMA = "seq long, sensor_id string, ts_ms long, value double"


def _readings(spark, n=400):
    rng, ts, rows = random.Random(5), 0, []
    for seq in range(n):
        ts += rng.choice([400, 1000, 1700, 2600, 3000, 9000])
        rows.append((seq, "a/temp" if seq % 9 else "b/temp", ts, rng.randrange(40) / 4))
    return spark.createDataFrame(rows, SCHEMA)


def test_regular_series_goes_on_across_blocks(spark):
    readings = _readings(spark).select("sensor_id", "ts_ms", "value")
    sensors = spark.createDataFrame([("a/temp", 1000)], "sensor_id string, period_ms long")
    whole = cleaning.regular_series(readings, sensors).collect()
    cut = cleaning.regular_series(readings, sensors, block_rows=7).collect()
    assert len(whole) > 400 and sorted(whole) == sorted(cut)
    # A segment holds every time from its first one on.
    segments = {}
    for row in cut:
        segments.setdefault((row.sensor_id, row.segment_ts_ms), []).append(row.ts_ms)
    for (sensor, start), times in segments.items():
        step = 1000 if sensor == "a/temp" else 10_000
        assert sorted(times) == list(range(start, start + step * len(times), step))
    starts = {s for s in segments}
    assert not any((sensor, start - (1000 if sensor == "a/temp" else 10_000)) in {(r.sensor_id, r.ts_ms) for r in cut}
                   for sensor, start in starts)


def test_quartiles_count_equal_values_first(spark):
    readings = _readings(spark)
    found = tk.quartiles(readings, width_ms=60_000)
    readings.createOrReplaceTempView("long_series_readings")
    expected = spark.sql("""
        SELECT sensor_id, ts_ms - ts_ms % 60000, count(*), percentile(value, 0.25), percentile(value, 0.75)
        FROM long_series_readings GROUP BY 1, 2""")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    # No task holds a map of values for every hour.
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().toString()
