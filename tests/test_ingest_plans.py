"""Ingest jobs against their SQL statements, the CSV round trip, and
hand-made lines covering each parse rule."""

from __future__ import annotations

import math

import pytest

from fleetwatch.operators import ingest as I
from fleetwatch.plans import ingest as P
from tests.compare import assert_same, duck

CASES = [
    (P.ingest_reading_lines, P.INGEST_READING_LINES_SQL),
    (P.reading_line_errors, P.READING_LINE_ERRORS_SQL),
    (P.reading_line_quality_by_file, P.READING_LINE_QUALITY_BY_FILE_SQL),
    (P.load_readings_csv, P.LOAD_READINGS_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), duck(d), sql)


# Made-up lines for the test, one per parse rule.
LINES = [
    ("a/b,1,2.5", None, ("a/b", 1, 2.5)),
    (" A/b ,+12,  -3e2\r", None, (" A/b ", 12, -300.0)),
    ("x,5,NaN,rssi=-80", None, ("x", 5, math.nan)),
    ("x,5,-Infinity", None, ("x", 5, -math.inf)),
    ("x,5,.5,,", None, ("x", 5, 0.5)),
    ("x,5,7.", None, ("x", 5, 7.0)),
    ("", "fields", None),
    ("id,ts,val", "ts", None),
    ("x,5", "fields", None),
    ("x,5,,", "fields", None),
    ("x,5.0,1", "ts", None),
    ("x, 5,1", "ts", None),
    ("x,99999999999999999999,1", "ts", None),
    ("x,5,nan", "value", None),
    ("x,5,inf", "value", None),
    ("x,5,1,5", None, ("x", 5, 1.0)),
    ("x,5,abc", "value", None),
    ("x;5;1", "fields", None),
    ("x,2026-02-03T00:00:00Z,1", "ts", None),
]


def test_parse_rules(spark):
    rows = [(i, "f.csv", i + 1, line) for i, (line, _, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {r.line_id: r for r in I.with_parse(df).collect()}
    for i, (line, reason, parsed) in enumerate(LINES):
        r = got[i]
        assert r.reason == reason, (line, r.reason)
        if parsed:
            sid, ts, v = parsed
            assert (r.sensor_id, r.ts_ms) == (sid, ts), line
            assert (math.isnan(v) and math.isnan(r.value)) or r.value == v, line
