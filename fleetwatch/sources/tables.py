"""Loading the fleet's tables.

Paths always come from the caller; the library names no data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = ["seq", "sensor_id", "ts_ms", "value"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings ``seq, sensor_id, ts_ms, value``."""
    return table(spark, data_dir, "readings").select(
        F.col("seq").cast("long"), F.col("sensor_id").cast("string"),
        F.col("ts_ms").cast("long"), F.col("value").cast("double"))


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor registry."""
    return table(spark, data_dir, "sensors")


def sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type settings (units and detector thresholds)."""
    return table(spark, data_dir, "sensor_types")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines with file name, line number and delivery order."""
    return table(spark, data_dir, "reading_lines")
