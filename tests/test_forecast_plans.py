"""Rolling forecast jobs against their SQL statements."""

from __future__ import annotations

import pytest

from fleetwatch.plans import forecast as P
from tests.compare import assert_same, duck

CASES = [
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.align_forecasts, P.ALIGN_FORECASTS_SQL),
    (P.rolling_forecast_naive, P.ROLLING_FORECAST_NAIVE_SQL),
    (P.rolling_forecast_ar1, P.ROLLING_FORECAST_AR1_SQL),
    (P.forecast_outliers_naive, P.FORECAST_OUTLIERS_NAIVE_SQL),
    (P.forecast_window_summary_naive, P.FORECAST_WINDOW_SUMMARY_NAIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_ar1_small_tables(spark, tiny_dir):
    assert_same(P.rolling_forecast_ar1(spark, tiny_dir), duck(tiny_dir), P.ROLLING_FORECAST_AR1_SQL)
