"""Jobs on single unusual readings, short series and tables of several files."""

from __future__ import annotations

import math
import shutil

from fleetwatch.operators import lof as L
from fleetwatch.plans import arima, ingest, streaming

SCHEMA = "seq long, sensor_id string, ts_ms long, value double"
HOUR = 3_600_000


def test_csv_keeps_spaces_around_ids_and_spreads_a_sensor(spark, scratch_dir):
    rows = [(i, s, i * 24 * HOUR, float(i)) for i in range(20) for s in [" wifi/0x4/temp", "wifi/0x4/temp", "wifi/0x4/temp "]]
    df = spark.createDataFrame(rows, SCHEMA)
    ingest.write_readings_csv(df, f"{scratch_dir}/csv")
    back = ingest.read_readings_csv(spark, f"{scratch_dir}/csv")
    assert sorted(map(tuple, back.collect())) == sorted((s, t, v) for _, s, t, v in rows)


def test_infinite_value_is_an_outlier_and_harms_no_other(spark):
    rows = [(i, "a/temp", i * 1000, float(i % 3)) for i in range(40)]
    rows[20] = (20, "a/temp", 20_000, math.inf)
    got = {r.seq: r for r in L.series_lof(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 40 and got[20].is_outlier and sum(r.is_outlier for r in got.values()) < 5


def test_arima_takes_series_of_one_to_three_rows(spark, scratch_dir):
    rows = [(10 * n + i, f"s{n}/temp", i * 60_000, float(i * i)) for n in (1, 2, 3, 9) for i in range(n)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/readings.parquet")
    spark.createDataFrame([(f"s{n}/temp", 60_000) for n in (1, 2, 3, 9)], "sensor_id string, period_ms long") \
        .selectExpr("sensor_id", "'0x1' node", "'temp' sensor_type", "'wifi' network", "period_ms") \
        .write.parquet(f"{scratch_dir}/sensors.parquet")
    for job in (arima.fit_arima, arima.holdout_forecast, arima.updating_forecast):
        assert len(job(spark, scratch_dir).collect()) >= 1


def test_late_lines_do_not_depend_on_files(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    lines.repartition(6).write.parquet(f"{scratch_dir}/reading_lines.parquet")
    shutil.copy(f"{odd_dir}/sensor_types.parquet", f"{scratch_dir}/sensor_types.parquet")
    one, six = (sorted(map(str, streaming.stream_late_rows(spark, d).collect())) for d in (odd_dir, scratch_dir))
    assert one == six
