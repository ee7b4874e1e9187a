"""Clean readings, outlier episodes and the nightly table against SQL, and their steps on small tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetwatch.operators import cleaning
from fleetwatch.operators.tukey import outlier_episodes
from fleetwatch.plans import ingest, nightly, profiling, tukey
from tests.compare import assert_same, duck

SCHEMA = "seq long, sensor_id string, ts_ms long, value double"
HOUR, DAY = 3_600_000, 86_400_000


@pytest.mark.parametrize("job, sql", [
    (ingest.clean_readings_job, ingest.CLEAN_READINGS_JOB_SQL),
    (tukey.outlier_episodes, tukey.OUTLIER_EPISODES_SQL),
    (nightly.nightly_window_update, nightly.NIGHTLY_WINDOW_UPDATE_SQL),
    (ingest.regular_series_job, ingest.REGULAR_SERIES_JOB_SQL),
    (profiling.noisy_sensors, profiling.NOISY_SENSORS_SQL),
], ids=["clean", "episodes", "nightly", "regular", "noisy"])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_every_row_is_kept_or_set_aside_once(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet").select("seq", "sensor_id", "ts_ms", "value")
    kept, aside = cleaning.clean(readings).drop("n_rows", "n_values"), cleaning.set_aside(readings)
    key = lambda r: (r.seq, r.sensor_id, r.ts_ms, str(r.value))
    assert Counter(map(key, kept.unionByName(aside.drop("reason")).collect())) == Counter(map(key, readings.collect()))
    assert sorted(map(key, cleaning.clean(kept).collect())) == sorted(map(key, kept.collect()))


def test_reasons(spark):
    # Row 1 came twice; 2 repeats its value, 3 has another one; the rest can't be used.
    values = [(1, 5.0), (1, 5.0), (2, 5.0), (3, 6.0), (3, 6.0), (0, None), (4, math.nan), (5, -999.0), (5, -999.0), (6, math.inf)]
    rows = spark.createDataFrame([(s, "a/temp", 10, v) for s, v in values] + [(9, "A/temp", 10, -999.0)], SCHEMA)
    assert [(r.seq, r.value, r.n_rows, r.n_values) for r in cleaning.clean(rows).collect()] == [(1, 5.0, 10, 2)]
    got = Counter((r.seq, r.reason) for r in cleaning.set_aside(rows).collect())
    assert got == {(1, "re-delivered"): 1, (2, "retransmitted"): 1, (3, "conflicting"): 1, (3, "re-delivered"): 1,
                   (0, "unusable"): 1, (4, "unusable"): 1, (5, "unusable"): 2, (6, "unusable"): 1, (9, "unusable"): 1}


def test_episodes_cross_hours_and_end_at_inliers(spark):
    flags = [0, 1, 1, 1, 0, 1, 0, 0, 1, 1]
    rows = [(100 - i, "a", i * HOUR // 2, float(i), bool(f)) for i, f in enumerate(flags)] + [(1, "b", 0, 1.0, True)]
    got = outlier_episodes(spark.createDataFrame(rows, SCHEMA + ", is_outlier boolean")).collect()
    assert sorted((r.sensor_id, r.first_seq, r.start_ts_ms, r.n_rows, r.min_value, r.max_value) for r in got) == [
        ("a", 92, 4 * HOUR, 2, 8.0, 9.0), ("a", 95, 5 * HOUR // 2, 1, 5.0, 5.0), ("a", 99, HOUR // 2, 3, 1.0, 3.0),
        ("b", 1, 0, 1, 1.0, 1.0)]


def test_late_readings_correct_their_hour_and_days_count_once(spark, scratch_dir):
    first = [(i, "a", i * 1000, float(i % 3)) for i in range(20)] + [(20, "a", 1000, math.nan)]
    late = [(30, "a", 5000, 50.0), (31, "a", DAY + 5, 1.0)]
    day = lambda rows: spark.createDataFrame(rows, SCHEMA)
    table = f"{scratch_dir}/hours"
    assert nightly.add_day(table, day(first), "1970-01-01") and nightly.add_day(table, day(late), "1970-01-02")
    before = sorted(map(tuple, nightly.stored_hours(spark, table).collect()))
    assert [r[2:5] for r in before] == [(1, 20, 2), (0, 1, 1)]
    assert not nightly.add_day(table, day(late), "1970-01-02")
    assert sorted(map(tuple, nightly.stored_hours(spark, table).collect())) == before
