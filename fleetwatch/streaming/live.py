"""A detector that keeps running on arriving files and maintains a status table.

Two streaming queries share the work.

*Accepting* (:func:`accept`) handles lines in the order of their ids: it sets bad
lines aside, moves the event clock (the largest time of any sensor so far) and
drops rows whose hour had ended before them.  The rest of a micro-batch appears at
once, as one folder; a batch that runs again after a crash finds it there.

*Watching* (:func:`watch`) reads these folders and keeps one state per sensor in
Spark's state store: the smoothing level, the warm-up gate, totals, and the rows of
hours that are still open.  An event-time timer closes a silent sensor's hours.
The status counts open hours as if they ended now, so it is never behind, and only
sensors with new rows are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatch.functions.columns import HOUR_MS, hour_start_ms, sensor_type, to_ts
from fleetwatch.operators import ingest as I
from fleetwatch.operators.series import with_running_max_before
from fleetwatch.operators.smoothing import GATE_ROWS, smoothed_levels
from fleetwatch.sources import store

# Batches after which the status table is written as a whole.
MERGE_EVERY = 20

_ROWS = "ord BIGINT, sensor_id STRING, ts_ms BIGINT, value DOUBLE, window_end TIMESTAMP"
_OPEN = np.dtype([("ts", "<i8"), ("ord", "<i8"), ("value", "<f8")])
_STATE = "s BIGINT, level DOUBLE, total_out BIGINT, total_in BIGINT, threshold DOUBLE, open BINARY"
_STATUS = ("sensor_id STRING, last_ts_ms BIGINT, window_start TIMESTAMP, n_out BIGINT, n_in BIGINT, "
           "total_out BIGINT, total_in BIGINT, level DOUBLE")


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, every: str | None,
           mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.removeprefix("batch=")) for n in store.names(spark, folder) if n.startswith("batch="))


def accept(lines: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    """Start to parse a stream of ``line_id, file_name, line_no, line`` into ``accepted`` and ``quarantine``.

    Runs until all present input is consumed, or with ``every`` (such as "1 minute")
    until it is stopped.  ``clock`` holds the event clock after each batch.
    """
    own: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{out_dir}/accepted/batch={batch_id}"
        if store.exists(spark, final):
            return
        earlier = [b for b in _batches(spark, f"{out_dir}/clock") if b < batch_id]
        clock = spark.read.parquet(f"{out_dir}/clock/batch={earlier[-1]}").first()[0] if earlier else None
        parsed = I.with_parse(batch).persist()
        (parsed.filter("reason IS NOT NULL").select("line_id", "file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        rows = parsed.filter("reason IS NULL").select(F.col("line_id").alias("ord"), "sensor_id", "ts_ms", "value")
        newest = rows.agg(F.max("ts_ms")).first()[0]
        rows = with_running_max_before(rows.withColumn("_all", F.lit(0)), ["_all"], "ord", "ts_ms", "_before")
        before, end = F.greatest(F.col("_before"), F.lit(clock).cast("long")), hour_start_ms() + HOUR_MS
        staged = f"{out_dir}/staged/{uuid.uuid4().hex}"
        (rows.filter(F.coalesce(before < end, F.lit(True))).select("ord", "sensor_id", "ts_ms", "value", to_ts(end).alias("window_end"))
         .write.parquet(staged))
        clock = max((c for c in (clock, newest) if c is not None), default=None)
        spark.createDataFrame([(clock,)], "clock BIGINT").coalesce(1).write.mode("overwrite") \
            .parquet(f"{out_dir}/clock/batch={batch_id}")
        store.move(spark, staged, final)
        parsed.unpersist()
        # A batch that runs again needs the clock before it, and no older one.
        own.append(batch_id)
        store.remove_own(spark, [f"{out_dir}/clock/batch={b}" for b in own[:-3]])
        del own[:-3]

    return _start(lines, handle, f"{out_dir}/_accept", every)


def _hours(rows: np.ndarray, s: int, level: float | None, threshold: float) -> Iterator[tuple]:
    """End, outliers, inliers, and gate and level afterwards, of each hour of one sensor's rows."""
    rows = np.sort(rows, order=["ts", "ord"])
    ends = rows["ts"] // HOUR_MS * HOUR_MS + HOUR_MS
    for part in np.split(rows, np.flatnonzero(np.diff(ends)) + 1):
        value = part["value"][np.isfinite(part["value"])]
        n_out = int((np.abs(value - (level or 0.0)) > threshold).sum())
        if s + len(value) <= GATE_ROWS:
            s = 2 * s + len(value)
        else:
            s = GATE_ROWS
            if len(value):
                level = float(smoothed_levels(value[None])[0])
        yield int(part["ts"][0] // HOUR_MS * HOUR_MS + HOUR_MS), n_out, len(value) - n_out, s, level


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a sensor's new rows, close hours that the clock has passed, and report where the sensor stands."""
    s, level, total_out, total_in, threshold, held = state.get if state.exists else (0, None, 0, 0, 0.5, b"")
    rows, new = [np.frombuffer(held, _OPEN)], False
    if not state.hasTimedOut:
        for batch in batches:
            part = np.empty(len(batch), _OPEN)
            part["ts"], part["ord"] = batch["ts_ms"], batch["ord"]
            part["value"] = batch["value"].astype(float)
            threshold, new = float(batch["threshold"].iloc[0]), True
            rows.append(part)
    rows = np.concatenate(rows)
    clock, still_open = state.getCurrentWatermarkMs(), None
    now_out, now_in, now_level = total_out, total_in, level
    n_out = n_in = 0
    for end, n_out, n_in, now_s, now_level in _hours(rows, s, level, threshold) if len(rows) else ():
        now_out, now_in = now_out + n_out, now_in + n_in
        if end <= clock:
            s, level, total_out, total_in = now_s, now_level, now_out, now_in
        elif still_open is None:
            still_open = end
    left = rows[rows["ts"] // HOUR_MS * HOUR_MS + HOUR_MS > clock]
    state.update((s, level, total_out, total_in, threshold, left.tobytes()))
    if still_open is not None:
        state.setTimeoutTimestamp(max(still_open, clock + 1))
    if new:
        last = int(rows["ts"].max())
        yield pd.DataFrame({"sensor_id": [key[0]], "last_ts_ms": [last],
                            "window_start": [pd.Timestamp(last // HOUR_MS * HOUR_MS, unit="ms")], "n_out": [n_out],
                            "n_in": [n_in], "total_out": [now_out], "total_in": [now_in],
                            "level": pd.Series([now_level], dtype=float)})


def watch(spark: SparkSession, out_dir: str, sensor_types: DataFrame, every: str | None = None) -> StreamingQuery:
    """Start to label the accepted rows and to write the status of sensors that have new ones.

    ``sensor_types`` has one row per type and is sent to all tasks.  The watermark
    lies one hour behind the latest hour's end, so it passes an hour's end exactly
    when the event clock does.
    """
    types = F.broadcast(sensor_types.select("sensor_type", F.col("stream_threshold").cast("double").alias("threshold")))
    rows = (spark.readStream.schema(_ROWS).parquet(f"{out_dir}/accepted/*").withColumn("sensor_type", sensor_type())
            .join(types, "sensor_type", "left").fillna(0.5, ["threshold"]).withWatermark("window_end", "1 hour"))
    status = rows.groupBy("sensor_id").applyInPandasWithState(
        _update, _STATUS, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    own: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every MERGE_EVERY batches a folder holds the whole table, and older ones can go.
        if batch_id % MERGE_EVERY == 0 and batch_id:
            batch = _newest(_read_status(spark, out_dir, batch_id).unionByName(
                batch.withColumn("batch", F.lit(batch_id).cast("long")))).drop("batch")
        batch.write.mode("overwrite").parquet(f"{out_dir}/status/batch={batch_id}")
        own.append(batch_id)
        if batch_id % MERGE_EVERY == 1:
            store.remove_own(spark, [f"{out_dir}/status/batch={b}" for b in own if b < batch_id - 1])
            own[:] = [b for b in own if b >= batch_id - 1]

    return _start(status, handle, f"{out_dir}/_watch", every, "update")


def _read_status(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Status rows of all batches, or of those before one."""
    schema = f"{_STATUS}, batch BIGINT"
    if not _batches(spark, f"{out_dir}/status"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{out_dir}/status")
    return rows if before is None else rows.filter(F.col("batch") < before)


def _newest(status: DataFrame) -> DataFrame:
    columns = [c for c in status.columns if c not in ("sensor_id", "batch")]
    latest = status.groupBy("sensor_id").agg(F.max_by(F.struct(*columns, "batch"), "batch").alias("_s"))
    return latest.select("sensor_id", "_s.*")


def status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per sensor: its last reading, how long it has been silent, the outliers of
    its last hour and of all hours, and the level that its next hour is compared with."""
    clocks = _batches(spark, f"{out_dir}/clock")
    clock = spark.read.parquet(f"{out_dir}/clock/batch={clocks[-1]}").first()[0] if clocks else None
    return _newest(_read_status(spark, out_dir)).select("sensor_id", "last_ts_ms", (F.lit(clock).cast("long") - F.col("last_ts_ms")).alias("silence_ms"),
                                "window_start", "n_out", "n_in", "total_out", "total_in", "level")
