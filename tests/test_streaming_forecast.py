"""The streaming detector against a direct walk in Python, and its
exactly-once release of windows across a simulated crash and restart."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import functions as F

from fleetwatch.operators import ingest as I
from fleetwatch.plans import streaming as P
from fleetwatch.streaming import forecast as SF
from tests.test_smoothing_plans import _smooth


def _brute(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_lines AS SELECT * FROM read_parquet('{data_dir}/reading_lines.parquet')")
    rows = con.execute(P._late_sql() + "SELECT line_id, sensor_id, ts_ms, value FROM k WHERE NOT late").fetchall()
    th = dict(con.execute(f"SELECT sensor_type, stream_threshold FROM "
                          f"read_parquet('{data_dir}/sensor_types.parquet')").fetchall())
    by = {}
    for r in rows:
        by.setdefault(r[1], {}).setdefault(r[2] - r[2] % 3600000, []).append(r)
    out = {}
    for sid, wins in by.items():
        t = th.get(sid.rsplit("/", 1)[-1], 0.5)
        s, level = 0, None
        for ws in sorted(wins):
            w = sorted(wins[ws], key=lambda r: (r[2], r[0]))
            pred = 0.0 if level is None else level
            for r in w:
                fin = math.isfinite(r[3])
                out[r[0]] = (pred, (abs(r[3] - pred) > t) if fin else None)
            ys = [r[3] for r in w if math.isfinite(r[3])]
            if s + len(ys) <= 500:
                s = 2 * s + len(ys)
            else:
                s = 500
                if ys:
                    level = _smooth(ys)
    return out


def _check(got, want):
    assert len(got) == len(want)
    for lid, pred, flag in got:
        wp, wf = want[lid]
        assert math.isclose(pred, wp, rel_tol=1e-9, abs_tol=1e-9), (lid, pred, wp)
        assert flag == wf, (lid, flag, wf)


def test_stream_job_matches_direct_walk(spark, odd_dir):
    got = [(r.line_id, r.prediction, r.is_outlier)
           for r in P.stream_forecast_job(spark, odd_dir).collect()]
    _check(got, _brute(odd_dir))
    counts = P.stream_window_counts(spark, odd_dir)
    assert counts.groupBy("sensor_id", "window_start").count().filter("count > 1").count() == 0


def test_restart_releases_each_window_once(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    bounds = lines.selectExpr("percentile(line_id, array(0.33, 0.66)) AS q").first()["q"]
    inbox, out = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    parts = [F.col("line_id") <= bounds[0],
             (F.col("line_id") > bounds[0]) & (F.col("line_id") <= bounds[1]),
             F.col("line_id") > bounds[1]]
    det = SF.Detector(out, spark.read.parquet(f"{odd_dir}/sensor_types.parquet"))

    def to_rows(batch, batch_id):
        return I.parsed(batch).select(F.col("line_id").alias("ord"), "sensor_id", "ts_ms", "value")

    def stream():
        return (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
                .parquet(f"{inbox}/*"))

    for i in range(2):
        lines.filter(parts[i]).write.parquet(f"{inbox}/part{i}")
    SF.run(spark, stream(), to_rows, det, finish=False)
    # Simulate a crash after the last batch wrote its folders but before
    # its commit: the restart replays that batch.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    lines.filter(parts[2]).write.parquet(f"{inbox}/part2")
    SF.run(spark, stream(), to_rows, det)
    got = [(r.ord, r.prediction, r.is_outlier) for r in det.labelled(spark).collect()]
    _check(got, _brute(odd_dir))
    w = det.windows(spark)
    assert w.groupBy("sensor_id", "ws_ms").count().filter("count > 1").count() == 0


def test_live_detector_keeps_few_state_versions(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    bounds = lines.selectExpr("percentile(line_id, array(0.2, 0.4, 0.6, 0.8)) AS q").first()["q"]
    inbox, out = f"{scratch_dir}/live-inbox", f"{scratch_dir}/live-out"
    det = SF.Detector(out, spark.read.parquet(f"{odd_dir}/sensor_types.parquet"))

    def to_rows(batch, batch_id):
        return I.parsed(batch).select(F.col("line_id").alias("ord"), "sensor_id", "ts_ms", "value")

    edges = [float("-inf"), *bounds, float("inf")]
    part = lambda i: lines.filter((F.col("line_id") > edges[i]) & (F.col("line_id") <= edges[i + 1]))
    part(0).coalesce(1).write.parquet(f"{inbox}/part0")
    query = SF.run(spark, spark.readStream.schema(lines.schema).parquet(f"{inbox}/*"), to_rows, det,
                   every="0 seconds")
    try:
        query.processAllAvailable()
        for i in range(1, 5):
            part(i).coalesce(1).write.parquet(f"{inbox}/part{i}")
            query.processAllAvailable()
    finally:
        query.stop()
    det.finish(spark)
    _check([(r.ord, r.prediction, r.is_outlier) for r in det.labelled(spark).collect()], _brute(odd_dir))
    for name in ("open", "clock", "model", "fits"):
        assert len(os.listdir(f"{out}/state/{name}")) <= SF.KEPT_VERSIONS
