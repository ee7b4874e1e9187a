"""Profiling jobs against their SQL statements over the odd and sf0.01 tables."""

from __future__ import annotations

import pytest

from fleetwatch.plans import profiling as P
from tests.compare import assert_same, duck

CASES = [
    (P.readings_event_time, P.READINGS_EVENT_TIME_SQL),
    (P.sensor_parts, P.SENSOR_PARTS_SQL),
    (P.time_range, P.TIME_RANGE_SQL),
    (P.select_sensors, P.SELECT_SENSORS_SQL),
    (P.series_span, P.SERIES_SPAN_SQL),
    (P.daily_measurement_counts, P.DAILY_MEASUREMENT_COUNTS_SQL),
    (P.hourly_measurement_counts, P.HOURLY_MEASUREMENT_COUNTS_SQL),
    (P.busiest_days, P.BUSIEST_DAYS_SQL),
    (P.tumbling_windows, P.TUMBLING_WINDOWS_SQL),
    (P.dense_windows, P.DENSE_WINDOWS_SQL),
    (P.expected_counts, P.EXPECTED_COUNTS_SQL),
    (P.outage_windows, P.OUTAGE_WINDOWS_SQL),
    (P.node_rate_consistency, P.NODE_RATE_CONSISTENCY_SQL),
    (P.unregistered_sensors, P.UNREGISTERED_SENSORS_SQL),
    (P.missing_by_node_day, P.MISSING_BY_NODE_DAY_SQL),
    (P.readings_quality_report, P.READINGS_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
