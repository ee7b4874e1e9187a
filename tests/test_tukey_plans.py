"""Tukey jobs against their SQL statements, plus the approximate fences'
rank guarantee and the store's reuse rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetwatch.plans import tukey as P
from tests.compare import assert_same, duck

CASES = [
    (P.tukey_fences, P.TUKEY_FENCES_SQL),
    (P.tukey_labels, P.TUKEY_LABELS_SQL),
    (P.tukey_labels_k15, P.TUKEY_LABELS_K15_SQL),
    (P.tukey_window_summary, P.TUKEY_WINDOW_SUMMARY_SQL),
    (P.tukey_window_summary_dense, P.TUKEY_WINDOW_SUMMARY_DENSE_SQL),
    (P.tukey_sensor_report, P.TUKEY_SENSOR_REPORT_SQL),
    (P.split_outliers, P.SPLIT_OUTLIERS_SQL),
    (P.outlier_rate_by_type, P.OUTLIER_RATE_BY_TYPE_SQL),
    (P.node_outlier_timeline, P.NODE_OUTLIER_TIMELINE_SQL),
    (P.write_result_layouts, P.WRITE_RESULT_LAYOUTS_SQL),
    (P.tukey_outlier_job, P.TUKEY_OUTLIER_JOB_SQL),
    (P.cached_detection_results, P.CACHED_DETECTION_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_approx_fences_within_rank_bounds(spark, odd_dir):
    # A value repeated many times spans a run of ranks; it is a valid
    # quartile when that run meets the allowed band around 0.25 n / 0.75 n.
    got = P.approx_tukey_fences(spark, odd_dir)
    con = duck(odd_dir)
    con.register("got", got.toPandas())
    bad = con.execute("""
        WITH v AS (SELECT sensor_id, epoch_ms(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) AS ws, value
                   FROM readings WHERE value IS NOT NULL AND NOT isnan(value)),
        r AS (SELECT g.sensor_id, g.window_start, g.n, g.q1, g.q3,
                     count(*) FILTER (WHERE v.value < g.q1) AS l1, count(*) FILTER (WHERE v.value <= g.q1) AS r1,
                     count(*) FILTER (WHERE v.value < g.q3) AS l3, count(*) FILTER (WHERE v.value <= g.q3) AS r3,
                     count(*) FILTER (WHERE v.value = g.q1) AS e1, count(*) FILTER (WHERE v.value = g.q3) AS e3,
                     count(*) AS cnt
              FROM got g JOIN v ON v.sensor_id = g.sensor_id AND v.ws = g.window_start GROUP BY ALL)
        SELECT * FROM r WHERE e1 = 0 OR e3 = 0 OR cnt <> n
           OR r1 < 0.24 * n - 1 OR l1 + 1 > 0.26 * n + 1
           OR r3 < 0.74 * n - 1 OR l3 + 1 > 0.76 * n + 1
    """).fetchall()
    assert not bad, bad[:5]
    assert got.filter(F.col("lower") != F.col("q1") - 3 * (F.col("q3") - F.col("q1"))).count() == 0


def test_store_reuses_only_same_parameters(spark, tiny_dir):
    first = P.tukey_results(spark, tiny_dir, 3.0)[1]
    again = P.tukey_results(spark, tiny_dir, 3.0)[1]
    assert first.inputFiles() == again.inputFiles()
    other = P.tukey_results(spark, tiny_dir, 1.5)[1]
    assert other.inputFiles() != first.inputFiles()
    assert other.agg(F.sum("n_out")).first()[0] >= first.agg(F.sum("n_out")).first()[0]
