"""The live detector's status against a direct walk, with restarts, a broken-off batch and silent sensors."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fleetwatch.plans import streaming as P
from fleetwatch.sources import store
from fleetwatch.streaming import live
from tests.compare import duck
from tests.test_smoothing_plans import _smooth

HOUR = 3_600_000


def walk(data_dir):
    """Status of every sensor after all lines, from a plain loop over its hours."""
    con = duck(data_dir)
    rows = con.execute(P._late_sql() + "SELECT line_id, sensor_id, ts_ms, value FROM k WHERE NOT late").fetchall()
    newest = con.execute(P._late_sql() + "SELECT max(ts_ms) FROM k").fetchone()[0]
    limits = dict(con.execute("SELECT sensor_type, stream_threshold FROM sensor_types").fetchall())
    hours = {}
    for line, sensor, ts, value in rows:
        hours.setdefault(sensor, {}).setdefault(ts // HOUR, []).append((ts, line, value))
    out = {}
    for sensor, windows in hours.items():
        s, level, total = 0, None, [0, 0]
        for hour in sorted(windows):
            usable = [v for _, _, v in sorted(windows[hour]) if math.isfinite(v)]
            wrong = sum(abs(v - (level or 0.0)) > limits.get(sensor.rsplit("/", 1)[-1], 0.5) for v in usable)
            total = [total[0] + wrong, total[1] + len(usable) - wrong]
            if s + len(usable) <= 500:
                s = 2 * s + len(usable)
            else:
                s, level = 500, _smooth(usable) if usable else level
        last = max(ts for rows in windows.values() for ts, _, _ in rows)
        out[sensor] = (last, newest - last, hour * HOUR, wrong, len(usable) - wrong, *total, level)
    return out


def compare(status, want):
    got = {r.sensor_id: (r.last_ts_ms, r.silence_ms, r.window_start, r.n_out, r.n_in, r.total_out, r.total_in, r.level)
           for r in status.withColumn("window_start", F.unix_millis("window_start")).collect()}
    assert got.keys() == want.keys() and status.count() == len(want)
    for sensor, mine in got.items():
        assert mine[:7] == want[sensor][:7], sensor
        assert (mine[7] is None) == (want[sensor][7] is None)
        assert mine[7] is None or math.isclose(mine[7], want[sensor][7], rel_tol=1e-9, abs_tol=1e-9)


def test_status_job(spark, odd_dir):
    want = walk(odd_dir)
    compare(P.live_detector_status(spark, odd_dir), want)
    compare(P.live_detector_status(spark, odd_dir), want)  # nothing new, nothing counted again


def test_restarts_and_merged_status(spark, odd_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "MERGE_EVERY", 2)
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    edges = [-1, *lines.selectExpr("percentile(line_id, array(0.2, 0.4, 0.6, 0.8)) AS q").first()["q"], math.inf]
    out, inbox = f"{scratch_dir}/out", f"{scratch_dir}/inbox"
    types = spark.read.parquet(f"{odd_dir}/sensor_types.parquet")
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        lines.filter((F.col("line_id") > a) & (F.col("line_id") <= b)).coalesce(1).write.parquet(f"{inbox}/part{i}")
        live.accept(spark.readStream.schema(lines.schema).parquet(f"{inbox}/*"), out).awaitTermination()
        if i == 2:  # as if the run had ended before it could note that the batch was done
            last = max((f for f in os.listdir(f"{out}/_accept/commits") if f.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                if os.path.exists(f"{out}/_accept/commits/{name}"):
                    os.remove(f"{out}/_accept/commits/{name}")
            live.accept(spark.readStream.schema(lines.schema).parquet(f"{inbox}/*"), out).awaitTermination()
        live.watch(spark, out, types).awaitTermination()
    compare(live.status(spark, out), walk(odd_dir))
    bad = sum(spark.read.parquet(f"{out}/quarantine/{n}").count() for n in store.names(spark, f"{out}/quarantine"))
    accepted = sum(spark.read.parquet(f"{out}/accepted/{n}").count() for n in store.names(spark, f"{out}/accepted"))
    late = duck(odd_dir).execute(P.STREAM_LATE_ROWS_SQL).fetchall()
    assert bad + accepted + len(late) == lines.count()
