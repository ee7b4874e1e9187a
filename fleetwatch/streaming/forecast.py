"""The streaming forecast detector.

Rows arrive in order of an arrival key ``ord`` (line id, or the collector's
sequence number).  The *event clock* is the largest ``ts_ms`` seen so far,
over all sensors.  A row is late, and dropped, when the clock before it
(over rows with a smaller ``ord``) has reached the end of its UTC hour: that
hour has already been closed.  Per sensor, an hour closes once the clock
passes its end (and at the end of input); its rows, in ``(ts_ms, ord)``
order, are labelled against the sensor's current smoothing level (0 before
the first fit, threshold per sensor type), then the warm-up gate decides
whether the hour refits the level.

Each micro-batch is handled by ``foreachBatch`` with DataFrame operations
only.  State lives in small tables beside the output, one version per
batch: the clock, the rows of still-open hours and the per-sensor model
``(s, level)``.  Batch ``k`` reads the latest version before ``k`` and
writes every output and state table into its own ``batch=k`` folders,
replacing them if present, so a batch replayed after a crash gives the
same folders and every hour is released exactly once.  A detector removes
the state versions that it wrote itself once newer batches no longer need
them, so a long run keeps a few versions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import HOUR_MS, hour_start_ms, is_finite, sensor_type, to_ts
from fleetwatch.operators import smoothing as SM
from fleetwatch.operators.series import with_row_number, with_running_max_before
from fleetwatch.sources import store

# Versions of the state that a running detector keeps; a replay needs one before the last.
KEPT_VERSIONS = 3

ROW_COLUMNS = ["ord", "sensor_id", "ts_ms", "value"]


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p = store._fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len("batch="):]))
    return sorted(out)


def _latest(spark: SparkSession, out_dir: str, name: str, before: int | None) -> int | None:
    vs = [v for v in _versions(spark, f"{out_dir}/state/{name}") if before is None or v < before]
    return vs[-1] if vs else None


def _write(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")


class Detector:
    """One detector's output folder and settings."""

    def __init__(self, out_dir: str, sensor_types: DataFrame, doubling: bool = True):
        self.out_dir = out_dir.rstrip("/")
        # One row per sensor type: small by nature, so broadcast.
        self.thresholds = F.broadcast(sensor_types.select(
            "sensor_type", F.col("stream_threshold").cast("double")))
        self.doubling = doubling
        self._own_batches: list[int] = []

    def _state(self, spark: SparkSession, name: str, batch_id: int, schema: str):
        v = _latest(spark, self.out_dir, name, batch_id)
        if v is None:
            return spark.createDataFrame([], schema), None
        return spark.read.parquet(f"{self.out_dir}/state/{name}/batch={v}"), v

    def process(self, rows: DataFrame, batch_id: int, final: bool = False) -> None:
        """Handle one micro-batch of ``ord, sensor_id, ts_ms, value`` rows."""
        spark = rows.sparkSession
        clock_df, _ = self._state(spark, "clock", batch_id, "clock long, final boolean")
        prior = clock_df.select(F.max("clock")).first()[0]
        open_rows, _ = self._state(spark, "open", batch_id,
                                   "ord long, sensor_id string, ts_ms long, value double")
        model, _ = self._state(spark, "model", batch_id, "sensor_id string, s long, level double")

        rows = rows.select(*ROW_COLUMNS).withColumn("_g", F.lit(0))
        rows = with_running_max_before(rows, ["_g"], "ord", "ts_ms", "_clock").drop("_g")
        before = F.greatest(F.col("_clock"), F.lit(prior).cast("long"))
        end = hour_start_ms("ts_ms") + HOUR_MS
        rows = rows.withColumn("_late", F.coalesce(before >= end, F.lit(False))).persist()
        late = rows.filter("_late").select("ord", "sensor_id", "ts_ms",
                                           (before - F.col("ts_ms")).alias("lag_ms"))
        _write(late, self.out_dir, "late", batch_id)
        new_max = rows.select(F.max("ts_ms")).first()[0]
        clock = max([c for c in (prior, new_max) if c is not None], default=None)

        pending = open_rows.unionByName(rows.filter(~F.col("_late")).select(*ROW_COLUMNS))
        pending = pending.withColumn("ws_ms", hour_start_ms("ts_ms"))
        if final or clock is None:
            closing = F.lit(bool(final))
        else:
            closing = F.col("ws_ms") + HOUR_MS <= F.lit(clock)
        pending = pending.withColumn("_close", closing).persist()
        closed = pending.filter("_close").drop("_close")
        self._release(closed, model, batch_id)
        _write(pending.filter(~F.col("_close")).select(*ROW_COLUMNS), self.out_dir,
               "state/open", batch_id)
        _write(spark.createDataFrame([(clock, bool(final))], "clock long, final boolean"),
               self.out_dir, "state/clock", batch_id)
        rows.unpersist()
        pending.unpersist()
        self._drop_old_state(spark, batch_id)

    def _drop_old_state(self, spark: SparkSession, batch_id: int) -> None:
        """Remove state that this object wrote for batches long before ``batch_id``."""
        old = [b for b in self._own_batches if b <= batch_id - KEPT_VERSIONS]
        for b in old:
            for name in ("open", "clock", "model", "fits"):
                fs, path = store._fs(spark, f"{self.out_dir}/state/{name}/batch={b}")
                fs.delete(path, True)
        self._own_batches = [b for b in self._own_batches if b not in old and b != batch_id] + [batch_id]

    def _release(self, closed: DataFrame, model: DataFrame, batch_id: int) -> None:
        usable = closed.filter(is_finite("value"))
        ranked = with_row_number(usable, ["sensor_id", "ws_ms"], ["ts_ms", "ord"], "_r")
        fit_rows = ranked.select("sensor_id", "ws_ms", (F.col("_r") - 1).alias("j"), "value")
        # Every closing window walks the gate, with n its usable rows.
        wins = closed.groupBy("sensor_id", "ws_ms").agg(
            F.count_if(is_finite("value")).cast("long").alias("n"))
        spark = closed.sparkSession
        fits_dir = f"{self.out_dir}/state/fits/batch={batch_id}"

        def materialise(w: DataFrame) -> DataFrame:
            # The window table feeds both the labels and the new model; it
            # is written once per batch instead of being cached.
            w.write.mode("overwrite").parquet(fits_dir)
            return spark.read.parquet(fits_dir)

        preds, new_model = SM.forecast_windows(fit_rows, self.doubling, model, wins, materialise)
        lab = (closed.join(preds, ["sensor_id", "ws_ms"], "left")
               .withColumn("sensor_type", sensor_type())
               .join(self.thresholds, "sensor_type", "left")
               .withColumn("prediction", F.coalesce("prediction", F.lit(0.0))))
        thr = F.coalesce(F.col("stream_threshold"), F.lit(0.5))
        lab = lab.withColumn("is_outlier", F.when(
            is_finite("value"), F.abs(F.col("value") - F.col("prediction")) > thr))
        lab = lab.select("ord", "sensor_id", "ts_ms", "value", "ws_ms", "prediction",
                         "is_outlier").persist()
        _write(lab, self.out_dir, "labelled", batch_id)
        (lab.select("sensor_id", "ts_ms", "value", "prediction",
                    F.when(F.col("is_outlier"), 1).when(~F.col("is_outlier"), 0).alias("outlier"))
         .write.mode("overwrite").option("header", "false")
         .csv(f"{self.out_dir}/points/batch={batch_id}"))
        windows = lab.groupBy("sensor_id", "ws_ms").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_outlier")).alias("n_out"),
            F.count_if(~F.col("is_outlier")).alias("n_in"),
            F.min("ord").alias("first_ord"), F.max("ord").alias("last_ord"))
        _write(windows, self.out_dir, "windows", batch_id)
        _write(new_model, self.out_dir, "state/model", batch_id)
        lab.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Close every open hour at the end of input (once)."""
        v = _latest(spark, self.out_dir, "clock", None)
        if v is not None and spark.read.parquet(
                f"{self.out_dir}/state/clock/batch={v}").first()["final"]:
            return
        empty = spark.createDataFrame([], "ord long, sensor_id string, ts_ms long, value double")
        self.process(empty, (v if v is not None else -1) + 1, final=True)

    def labelled(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/labelled").drop("batch")

    def windows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/windows").drop("batch")

    def late(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/late").drop("batch")


def run(spark: SparkSession, stream: DataFrame, to_rows, detector: Detector,
        finish: bool = True, every: str | None = None):
    """Run ``stream`` through ``to_rows`` (micro-batch -> rows) into the
    detector until the available input is consumed, then close all hours.

    With ``every`` (such as ``"1 minute"``) the detector keeps running on new
    input at that interval, and the started query is returned at once; hours
    close as the event clock passes them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        detector.process(to_rows(batch, batch_id), batch_id)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{detector.out_dir}/_checkpoint"))
    if every:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if finish:
        detector.finish(spark)
    return q


def labelled_points(det: Detector, spark: SparkSession) -> DataFrame:
    """The detector's labelled rows in the window layout's column names."""
    lab = det.labelled(spark)
    return lab.select("ord", "sensor_id", "ts_ms", "value", "prediction", "is_outlier",
                      to_ts("ws_ms").alias("window_start"))

