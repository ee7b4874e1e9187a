"""Continuous ingest of raw reading lines.

The lines' folder is read as a file stream (new files become new
micro-batches).  Each micro-batch is parsed with the batch parser and
written by ``foreachBatch`` into its own ``batch=<id>`` folder of the
readings table and of the quarantine table, replacing that folder if it
exists.  Progress lives in the query's checkpoint, so after a stop or crash
a restarted query re-runs at most the unfinished batch, whose folders are
rewritten: every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import ingest as I


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = I.with_parse(batch).persist()
        try:
            (parsed.filter("reason IS NULL").select("line_id", "sensor_id", "ts_ms", "value")
             .write.mode("overwrite").parquet(f"{out_dir}/readings/batch={batch_id}"))
            (parsed.filter("reason IS NOT NULL")
             .select("line_id", "file_name", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def start_ingest(spark: SparkSession, lines_path: str, out_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 query_name: str | None = None):
    """Start the ingest stream from ``lines_path`` into ``out_dir``
    (``readings/``, ``quarantine/`` and ``_checkpoint/``)."""
    schema = spark.read.parquet(lines_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(lines_path)
    writer = (stream.writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings table written by the stream."""
    return spark.read.parquet(f"{out_dir}/readings").drop("batch")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by the stream."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
