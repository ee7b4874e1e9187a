"""Streaming detector jobs: raw reading lines (or the collector's typed
readings) read as a stream, late rows dropped, hourly windows per sensor
labelled against the smoothing level and released once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import HOUR_MS, to_ts
from fleetwatch.operators import ingest as I
from fleetwatch.sources import store
from fleetwatch.sources import tables as T
from fleetwatch.streaming import forecast as SF
from fleetwatch.streaming import live


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A file stream watches a folder or a glob; the glob names the table.  All
    # files present form one batch: files are not in delivery order, rows are.
    return (spark.readStream.schema(schema)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def line_detector(spark: SparkSession, data_dir: str) -> SF.Detector:
    """Run (or resume) the detector over the raw reading lines.  The output
    folder is keyed by the input, so every job over the same lines shares
    one run and a rerun adds nothing."""
    lines = T.reading_lines(spark, data_dir)
    key = store.result_key("stream_detector_lines", store.input_identity(spark, lines), {"v": 2})
    det = SF.Detector(f"{store.shared_dir(spark)}/fleetwatch/streams/detector-{key}",
                      T.sensor_types(spark, data_dir))

    def to_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = I.with_parse(batch)
        (parsed.filter("reason IS NOT NULL")
         .select("line_id", "file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(f"{det.out_dir}/quarantine/batch={batch_id}"))
        return parsed.filter("reason IS NULL").select(
            F.col("line_id").alias("ord"), "sensor_id", "ts_ms", "value")

    SF.run(spark, _stream_of(spark, data_dir, "reading_lines"), to_rows, det)
    return det


def stream_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled kept lines of the streaming detector over raw lines."""
    lab = line_detector(spark, data_dir).labelled(spark)
    return lab.select(F.col("ord").alias("line_id"), "sensor_id", "ts_ms", "value", "prediction",
                      "is_outlier")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier and inlier counts per released window."""
    w = line_detector(spark, data_dir).windows(spark)
    return w.select("sensor_id", to_ts("ws_ms").alias("window_start"),
                    to_ts(F.col("ws_ms") + HOUR_MS).alias("window_end"),
                    F.col("n_out").cast("long"), F.col("n_in").cast("long"))


def stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released windows with their kept row counts and line id range."""
    w = line_detector(spark, data_dir).windows(spark)
    return w.select("sensor_id", to_ts("ws_ms").alias("window_start"),
                    to_ts(F.col("ws_ms") + HOUR_MS).alias("window_end"), F.col("n").cast("long"),
                    F.col("first_ord").alias("first_line_id"),
                    F.col("last_ord").alias("last_line_id"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines dropped as late, with how far the clock had passed them."""
    late = line_detector(spark, data_dir).late(spark)
    return late.select(F.col("ord").alias("line_id"), "sensor_id", "ts_ms",
                       F.col("lag_ms").cast("long"))


def live_detector_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live detector over the raw lines that are present, and return
    where every sensor stands.  The output folder is keyed by the input, so a
    second run finds all lines consumed and counts none again."""
    lines = T.reading_lines(spark, data_dir)
    key = store.result_key("live_detector", store.input_identity(spark, lines), {"v": 1})
    out_dir = f"{store.shared_dir(spark)}/fleetwatch/streams/live-{key}"
    live.accept(_stream_of(spark, data_dir, "reading_lines"), out_dir).awaitTermination()
    live.watch(spark, out_dir, T.sensor_types(spark, data_dir)).awaitTermination()
    return live.status(spark, out_dir)


def stream_forecast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector over the typed readings, in ``seq`` order."""
    readings = T.readings(spark, data_dir)
    key = store.result_key("stream_detector_readings", store.input_identity(spark, readings),
                           {"v": 1})
    det = SF.Detector(f"{store.shared_dir(spark)}/fleetwatch/streams/detector-{key}",
                      T.sensor_types(spark, data_dir))

    def to_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select(F.col("seq").cast("long").alias("ord"), "sensor_id",
                            F.col("ts_ms").cast("long"), F.col("value").cast("double"))

    SF.run(spark, _stream_of(spark, data_dir, "readings"), to_rows, det)
    return det.labelled(spark).select(F.col("ord").alias("seq"), "sensor_id", "ts_ms", "value",
                                      "prediction", "is_outlier")



def _late_sql() -> str:
    from fleetwatch.plans.ingest import INGEST_READING_LINES_SQL
    return f"""
WITH p AS ({INGEST_READING_LINES_SQL}),
c AS (SELECT *, max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clk
      FROM p),
k AS (SELECT *, coalesce(clk >= ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 + 3600000, false) AS late
      FROM c)
"""


STREAM_LATE_ROWS_SQL = _late_sql() + """
SELECT line_id, sensor_id, ts_ms, (clk - ts_ms)::BIGINT AS lag_ms FROM k WHERE late
"""

STREAM_WINDOWS_SQL = _late_sql() + """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, count(*) AS n,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws FROM k WHERE NOT late)
GROUP BY sensor_id, ws
"""
