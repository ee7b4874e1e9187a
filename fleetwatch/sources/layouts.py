"""The project's text layouts for detection results.

Inliers and outliers are headerless ``sensor_id,ts_ms,value`` lines with
epoch-millisecond times; window summaries carry the header
``id,start,stop,#out,#in,#miss`` with UTC date-times.  Each sensor gets its
own folder (``sensor=<id>``) below each kind; a large one is written by several
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WINDOW_HEADER = ["id", "start", "stop", "#out", "#in", "#miss"]


def utc_text(ts) -> "F.Column":
    """A timestamp as UTC wall-clock text, whatever the session time zone."""
    from pyspark.sql import SparkSession
    tz = SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, tz), DATETIME_FORMAT)


def _per_sensor(df: DataFrame, path: str, header: bool) -> None:
    # A sensor's rows meet in one task, or in as many as their size calls for.
    (df.hint("rebalance", "sensor").write.mode("overwrite").partitionBy("sensor")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("header", str(header).lower()).csv(path))


def write_points(labelled: DataFrame, out_dir: str) -> None:
    """``in`` and ``out`` folders of headerless ``id,ts,val`` lines."""
    pts = labelled.select(F.col("sensor_id").alias("sensor"), "sensor_id", "ts_ms", "value",
                          "is_outlier")
    _per_sensor(pts.filter(~F.col("is_outlier")).drop("is_outlier"), f"{out_dir}/in", False)
    _per_sensor(pts.filter(F.col("is_outlier")).drop("is_outlier"), f"{out_dir}/out", False)


def write_windows(summary: DataFrame, out_dir: str, folder: str = "window") -> None:
    """Window summaries with a header and date-times."""
    cols = [F.col("sensor_id").alias("sensor"), F.col("sensor_id").alias("id"),
            utc_text(F.col("window_start")).alias("start"),
            utc_text(F.col("window_end")).alias("stop"),
            F.col("n_out").alias("#out"), F.col("n_in").alias("#in"),
            F.col("n_miss").alias("#miss")]
    _per_sensor(summary.select(*cols), f"{out_dir}/{folder}", True)


def write_labelled(labelled: DataFrame, out_dir: str, folder: str = "labelled",
                   flag: str = "bool") -> None:
    """Labelled points with a header and date-times.  ``flag='is_in'``
    writes the inlier flag as 1 or -1 instead of a boolean."""
    lab = (F.when(F.col("is_outlier"), -1).otherwise(1).alias("is_in") if flag == "is_in"
           else F.col("is_outlier"))
    cols = [F.col("sensor_id").alias("sensor"), F.col("sensor_id").alias("id"),
            utc_text(F.timestamp_millis("ts_ms")).alias("ts"),
            F.col("value").alias("val")]
    if "prediction" in labelled.columns:
        cols.append(F.col("prediction").alias("pred"))
    _per_sensor(labelled.select(*cols, lab), f"{out_dir}/{folder}", True)


def count_written(spark: SparkSession, out_dir: str, kind: str, header: bool,
                  schema: str) -> DataFrame:
    """Data lines per sensor in a written folder (header lines excluded)."""
    df = (spark.read.schema(schema + ", sensor STRING").option("header", str(header).lower())
          .csv(f"{out_dir}/{kind}"))
    return df.groupBy(F.col("id").alias("sensor_id")).agg(F.count(F.lit(1)).alias("n_rows"))
