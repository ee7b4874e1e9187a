"""Transmission-gap jobs against their SQL statements, plus the rank
guarantee of the approximate gap percentiles."""

from __future__ import annotations

import pytest

from fleetwatch.plans import forecast as FP
from fleetwatch.plans import gaps as P
from tests.compare import assert_same, duck

CASES = [
    (P.transmission_gaps, P.TRANSMISSION_GAPS_SQL),
    (P.gap_histogram, P.GAP_HISTOGRAM_SQL),
    (P.window_gap_histogram, P.WINDOW_GAP_HISTOGRAM_SQL),
    (P.window_gap_lists, P.WINDOW_GAP_LISTS_SQL),
    (P.dominant_period, P.DOMINANT_PERIOD_SQL),
    (P.delayed_transmissions, P.DELAYED_TRANSMISSIONS_SQL),
    (P.network_gap_profile, P.NETWORK_GAP_PROFILE_SQL),
    (P.registry_period_mismatch, P.REGISTRY_PERIOD_MISMATCH_SQL),
    (P.compare_gap_histograms, P.COMPARE_GAP_HISTOGRAMS_SQL),
    (P.transmission_profile_job, P.TRANSMISSION_PROFILE_JOB_SQL),
    (P.fleet_health_report, P.FLEET_HEALTH_REPORT_SQL),
    (FP.sensor_thresholds, FP.SENSOR_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_job_matches_sql_small(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), duck(tiny_dir), sql)


def test_approx_gap_quantiles_within_rank_bounds(spark, odd_dir):
    got = P.approx_gap_quantiles(spark, odd_dir)
    con = duck(odd_dir)
    con.register("got", got.toPandas())
    bad = con.execute(f"""
        WITH g AS (SELECT sensor_id, gap_s FROM ({P.TRANSMISSION_GAPS_SQL}) WHERE gap_s IS NOT NULL),
        n AS (SELECT sensor_id, count(*) AS n_gaps FROM g GROUP BY 1),
        q AS (SELECT sensor_id, unnest([0.5, 0.9, 0.99]) AS p, unnest([p50_s, p90_s, p99_s]) AS v,
                     n_gaps AS got_n FROM got),
        r AS (SELECT q.*, n.n_gaps,
                     (SELECT count(*) FROM g WHERE g.sensor_id = q.sensor_id AND g.gap_s <= q.v) AS rk,
                     (SELECT count(*) FROM g WHERE g.sensor_id = q.sensor_id AND g.gap_s = q.v) AS hit
              FROM q JOIN n USING (sensor_id))
        SELECT * FROM r WHERE got_n != n_gaps OR hit = 0
           OR rk < (p - 0.01) * n_gaps OR rk > (p + 0.01) * n_gaps + 1 + (hit - 1)
    """).fetchall()
    assert not bad, bad[:5]
    assert got.count() == con.execute(
        f"SELECT count(DISTINCT sensor_id) FROM ({P.TRANSMISSION_GAPS_SQL}) WHERE gap_s IS NOT NULL"
    ).fetchone()[0]


def test_compare_gap_histograms_on_a_day_with_data(spark, tiny_dir):
    # Two sound sensors report on this day, so the zero-filled grid is
    # exercised (the default day and type may hold no rows in small tables).
    start = 1_771_459_200_000
    end = start + 86_400_000
    got = P.compare_gap_histograms(spark, tiny_dir, kind="sound", start_ms=start, end_ms=end)
    sql = (P.COMPARE_GAP_HISTOGRAMS_SQL.replace("'temp'", "'sound'")
           .replace(str(P.COMPARE_DAY_START_MS), str(start))
           .replace(str(P.COMPARE_DAY_END_MS), str(end)))
    assert got.filter("n = 0").count() > 0
    assert_same(got, duck(tiny_dir), sql)
