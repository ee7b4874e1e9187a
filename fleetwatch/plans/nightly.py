"""A stored table of hourly outlier counts that grows by one delivery day per run.

Late readings change hours that were counted before.  A run therefore keeps the
day's values, finds the hours that they belong to, and counts only these again,
from the values of all runs so far.  Folders below the table's folder:

* ``values/delivery=<day>/event_day=<day>``: finite readings by the day they came
  and the day they were measured, so a run reads only the days that it touches;
* ``hours/delivery=<day>``: the hours that this run counted.  The newest count of
  an hour is the valid one.  A complete folder also records that the day was added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import hour_start_ms, is_finite, to_ts
from fleetwatch.operators.series import with_running_max_before
from fleetwatch.operators.tukey import DEFAULT_K
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

_VALUES = "seq BIGINT, sensor_id STRING, ts_ms BIGINT, value DOUBLE, ws_ms BIGINT, delivery DATE, event_day DATE"
_HOUR = ["sensor_id", "ws_ms"]


def with_delivery_day(readings: DataFrame) -> DataFrame:
    """Add ``delivery``: the UTC day of the largest ``ts_ms`` of any sensor up to the row's ``seq``."""
    rows = with_running_max_before(readings.withColumn("_all", F.lit(0)), ["_all"], "seq", "ts_ms", "_before")
    clock = F.greatest("_before", "ts_ms")
    return rows.withColumn("delivery", to_ts(clock).cast("date")).drop("_all", "_before")


def add_day(table: str, arrived: DataFrame, day: str, k: float = DEFAULT_K) -> bool:
    """Add the finite readings ``arrived`` on ``day`` to the table in folder ``table``.

    Days must be added in order.  A day that was added before changes nothing and
    gives ``False``; a run that was broken off can be repeated.
    """
    spark = arrived.sparkSession
    if store.exists(spark, f"{table}/hours/delivery={day}/_SUCCESS"):
        return False
    values = f"{table}/values/delivery={day}"
    (arrived.filter(is_finite("value")).select("seq", "sensor_id", "ts_ms", "value", hour_start_ms().alias("ws_ms"),
                                               to_ts("ts_ms").cast("date").alias("event_day"))
     .write.mode("overwrite").partitionBy("event_day").parquet(values))
    touched_days = [name.removeprefix("event_day=") for name in store.names(spark, values) if "=" in name]
    known = (spark.read.schema(_VALUES).parquet(f"{table}/values")
             .filter(F.col("event_day").isin(touched_days) & (F.col("delivery") <= F.lit(day).cast("date"))))
    touched = known.filter(F.col("delivery") == F.lit(day).cast("date")).select(*_HOUR).distinct()
    rows = known.join(touched, _HOUR, "left_semi")
    # Equal values share their label, so an hour meets its fences as a table of its distinct values.
    counts = rows.groupBy(*_HOUR, "value").agg(F.count(F.lit(1)).alias("n"))
    hours = rows.groupBy(*_HOUR).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.size(F.collect_set("delivery")).cast("long").alias("n_deliveries"), F.max("delivery").alias("last_delivery"))
    reach = k * (F.col("q")[1] - F.col("q")[0])
    outside = (F.col("value") < F.col("q")[0] - reach) | (F.col("value") > F.col("q")[1] + reach)
    (counts.join(hours, _HOUR).groupBy(*_HOUR, "n_deliveries", "last_delivery")
     .agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_out"),
          F.sum(F.when(outside, 0).otherwise(F.col("n"))).alias("n_in"))
     .write.mode("overwrite").parquet(f"{table}/hours/delivery={day}"))
    return True


def stored_hours(spark: SparkSession, table: str) -> DataFrame:
    """``sensor_id, window_start, n_out, n_in, n_deliveries, last_delivery``: the newest count of every hour."""
    columns = ["n_out", "n_in", "n_deliveries", "last_delivery"]
    hours = spark.read.parquet(f"{table}/hours").groupBy(*_HOUR).agg(F.max_by(F.struct(*columns), "delivery").alias("h"))
    return hours.select("sensor_id", to_ts("ws_ms").alias("window_start"), "h.n_out", "h.n_in", "h.n_deliveries",
                        F.col("h.last_delivery").cast("timestamp").alias("last_delivery"))


def nightly_window_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the readings to their delivery days, add the days one after the
    other to a stored table, and return the table after the last one."""
    folder = store.run_dir(spark, "nightly_window_update")
    with_delivery_day(T.readings(spark, data_dir)).write.partitionBy("delivery").parquet(f"{folder}/arrived")
    days = sorted(n.removeprefix("delivery=") for n in store.names(spark, f"{folder}/arrived") if "=" in n)
    for day in days:
        arrived = spark.read.schema("seq BIGINT, sensor_id STRING, ts_ms BIGINT, value DOUBLE") \
            .parquet(f"{folder}/arrived/delivery={day}")
        add_day(f"{folder}/table", arrived, day)
    if not days:
        return spark.createDataFrame([], "sensor_id STRING, window_start TIMESTAMP, n_out BIGINT, n_in BIGINT, "
                                         "n_deliveries BIGINT, last_delivery TIMESTAMP")
    return stored_hours(spark, f"{folder}/table")


NIGHTLY_WINDOW_UPDATE_SQL = """
WITH r AS (SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws,
                  date_trunc('day', epoch_ms(max(ts_ms) OVER (ORDER BY seq))) AS delivery FROM readings),
v AS (SELECT * FROM r WHERE isfinite(value)),
q AS (SELECT sensor_id, ws, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             count(DISTINCT delivery) AS n_deliveries, max(delivery) AS last_delivery FROM v GROUP BY 1, 2)
SELECT sensor_id, epoch_ms(ws) AS window_start,
       count(*) FILTER (value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)) AS n_out,
       count(*) FILTER (value >= q1 - 3 * (q3 - q1) AND value <= q3 + 3 * (q3 - q1)) AS n_in,
       any_value(n_deliveries) AS n_deliveries, any_value(last_delivery)::TIMESTAMP AS last_delivery
FROM v JOIN q USING (sensor_id, ws) GROUP BY sensor_id, ws
"""
