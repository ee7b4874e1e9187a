"""Profiling jobs: spans, measurement frequencies, event time, selections,
windows, outages, registry checks and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.columns import DAY_MS, HOUR_MS, hour_start_ms, is_finite, sensor_type
from fleetwatch.operators import profiling as prof
from fleetwatch.operators import windows as win
from fleetwatch.sources import tables as T

# Shared SQL fragments: the type is the text after the last '/', the node
# the segment before it.
_TYPE = "regexp_extract(sensor_id, '[^/]*$', 0)"
_NODE = "CASE WHEN strpos(sensor_id, '/') > 0 THEN regexp_extract(sensor_id, '([^/]*)/[^/]*$', 1) END"
_VALID = "value IS NOT NULL AND NOT isnan(value)"
_E = "coalesce(floor(3600000 / s.period_ms), 360)::BIGINT"

# One week of the fleet's February 2026 data (2026-02-10 to 2026-02-17 UTC).
TIME_RANGE_START_MS = 1_770_681_600_000
TIME_RANGE_END_MS = 1_771_286_400_000


def readings_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time columns for every reading."""
    return prof.with_event_time(T.readings(spark, data_dir))


READINGS_EVENT_TIME_SQL = """
SELECT seq, sensor_id, ts_ms, epoch_ms(ts_ms) AS ts,
       date_trunc('hour', epoch_ms(ts_ms)) AS hour_start,
       date_trunc('day', epoch_ms(ts_ms)) AS day_start, ts_ms AS ts_ms_back
FROM readings
"""


def sensor_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node, type, network and report labels of every reporting sensor."""
    return prof.sensor_parts(T.readings(spark, data_dir))


SENSOR_PARTS_SQL = f"""
SELECT sensor_id,
       CASE WHEN len(string_split(sensor_id, '/')) >= 3 THEN split_part(sensor_id, '/', 1) END AS network,
       {_NODE} AS node, {_TYPE} AS sensor_type,
       CASE WHEN strpos(sensor_id, '/') > 0 THEN {_NODE} || '/' || {_TYPE} END AS label_slash,
       CASE WHEN strpos(sensor_id, '/') > 0 THEN {_NODE} || ',' || {_TYPE} END AS label_comma
FROM (SELECT DISTINCT sensor_id FROM readings)
"""


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of one week, chosen by a pushed-down filter on ``ts_ms``."""
    return prof.time_range(T.readings(spark, data_dir), TIME_RANGE_START_MS, TIME_RANGE_END_MS)


TIME_RANGE_SQL = f"""
SELECT seq, sensor_id, ts_ms, value FROM readings
WHERE ts_ms >= {TIME_RANGE_START_MS} AND ts_ms < {TIME_RANGE_END_MS}
"""


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all light sensors, chosen from the id."""
    return prof.select_sensors(T.readings(spark, data_dir), sensor_type_name="light")


SELECT_SENSORS_SQL = f"SELECT seq, sensor_id, ts_ms, value FROM readings WHERE {_TYPE} = 'light'"


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading and row counts per sensor."""
    return prof.series_span(T.readings(spark, data_dir))


SERIES_SPAN_SQL = f"""
SELECT sensor_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       epoch_ms(min(ts_ms)) AS first_ts, epoch_ms(max(ts_ms)) AS last_ts,
       count(*) AS n_rows, count(*) FILTER (WHERE {_VALID}) AS n_valid
FROM readings GROUP BY sensor_id
"""


def daily_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and UTC day."""
    return prof.measurement_frequency(T.readings(spark, data_dir), DAY_MS)


def hourly_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and UTC hour."""
    return prof.measurement_frequency(T.readings(spark, data_dir), HOUR_MS)


def _frequency_sql(width: int) -> str:
    return f"""
SELECT sensor_id, epoch_ms(ts_ms - ((ts_ms % {width}) + {width}) % {width}) AS bucket_start,
       count(*) AS n, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM readings GROUP BY 1, 2
"""


DAILY_MEASUREMENT_COUNTS_SQL = _frequency_sql(DAY_MS)
HOURLY_MEASUREMENT_COUNTS_SQL = _frequency_sql(HOUR_MS)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's three busiest UTC days."""
    return prof.busiest_days(T.readings(spark, data_dir), 3)


BUSIEST_DAYS_SQL = """
SELECT sensor_id, rank_no::INTEGER AS rank_no, epoch_ms(d) AS day_start, n FROM (
  SELECT sensor_id, d, n, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, d) AS rank_no
  FROM (SELECT sensor_id, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS d, count(*) AS n
        FROM readings GROUP BY 1, 2))
WHERE rank_no <= 3
"""


# Width of the seven-minute windows, which do not divide an hour evenly
# into a day's grid and so need the per-sensor origin.
TUMBLING_WIDTH_MS = 420_000


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-minute windows counted from midnight of each sensor's first day."""
    out = win.tumbling_windows(T.readings(spark, data_dir), TUMBLING_WIDTH_MS)
    return out.select("seq", "sensor_id", "ts_ms", "window_start_ms", "window_end_ms")


TUMBLING_WINDOWS_SQL = f"""
WITH o AS (SELECT sensor_id, min(ts_ms) - ((min(ts_ms) % 86400000) + 86400000) % 86400000 AS origin
           FROM readings GROUP BY 1)
SELECT seq, r.sensor_id, ts_ms,
       origin + floor((ts_ms - origin) / {TUMBLING_WIDTH_MS})::BIGINT * {TUMBLING_WIDTH_MS} AS window_start_ms,
       origin + floor((ts_ms - origin) / {TUMBLING_WIDTH_MS})::BIGINT * {TUMBLING_WIDTH_MS} + {TUMBLING_WIDTH_MS} AS window_end_ms
FROM readings r JOIN o USING (sensor_id)
"""


def dense_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly window of every sensor, empty ones included."""
    return win.dense_windows(T.readings(spark, data_dir))


DENSE_WINDOWS_SQL = f"""
WITH s AS (SELECT sensor_id, min(ts_ms) AS lo, max(ts_ms) AS hi FROM readings GROUP BY 1),
g AS (SELECT sensor_id, unnest(range(lo - ((lo % 86400000) + 86400000) % 86400000,
                                     hi - ((hi % 3600000) + 3600000) % 3600000 + 1, 3600000)) AS ws FROM s),
c AS (SELECT sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, count(*) AS n,
             count(*) FILTER (WHERE {_VALID}) AS n_valid FROM readings GROUP BY 1, 2)
SELECT g.sensor_id, epoch_ms(g.ws) AS window_start, epoch_ms(g.ws + 3600000) AS window_end,
       coalesce(n, 0) AS n, coalesce(n_valid, 0) AS n_valid
FROM g LEFT JOIN c USING (sensor_id, ws)
"""


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected readings per hour from each sensor's registered period."""
    return win.sensor_periods(T.readings(spark, data_dir), T.sensors(spark, data_dir))


EXPECTED_COUNTS_SQL = """
SELECT r.sensor_id, s.sensor_id IS NOT NULL AS registered,
       coalesce(s.period_ms, 10000) AS period_ms,
       floor(3600000 / coalesce(s.period_ms, 10000))::BIGINT AS expected_per_hour
FROM (SELECT DISTINCT sensor_id FROM readings) r LEFT JOIN sensors s USING (sensor_id)
"""


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of empty hours between each sensor's first and last reading."""
    return prof.outage_windows(T.readings(spark, data_dir))


OUTAGE_WINDOWS_SQL = """
WITH h AS (SELECT DISTINCT sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS h FROM readings),
p AS (SELECT sensor_id, h, lag(h) OVER (PARTITION BY sensor_id ORDER BY h) AS prev FROM h)
SELECT sensor_id, epoch_ms(prev + 3600000) AS outage_start, epoch_ms(h) AS outage_end,
       ((h - prev) // 3600000 - 1)::BIGINT AS n_hours
FROM p WHERE h - prev > 3600000
"""


def node_rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and day: the spread of its sensors' reading counts."""
    return prof.node_rate_consistency(T.readings(spark, data_dir))


NODE_RATE_CONSISTENCY_SQL = f"""
SELECT node, epoch_ms(d) AS day_start, count(*) AS n_sensors, min(n) AS min_n, max(n) AS max_n,
       max(n) - min(n) AS spread
FROM (SELECT {_NODE} AS node, sensor_id, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS d,
             count(*) AS n
      FROM readings WHERE strpos(sensor_id, '/') > 0 GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


def unregistered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting sensors missing from the registry, and silent registered ones."""
    return prof.unregistered_sensors(T.readings(spark, data_dir), T.sensors(spark, data_dir))


UNREGISTERED_SENSORS_SQL = """
SELECT sensor_id, 'unregistered' AS status, count(*) AS n_rows FROM readings
WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors) GROUP BY 1
UNION ALL
SELECT sensor_id, 'silent', 0 FROM sensors WHERE sensor_id NOT IN (SELECT sensor_id FROM readings)
"""


def missing_by_node_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and day: valid readings against registered expectations."""
    return prof.missing_by_node_day(T.readings(spark, data_dir), T.sensors(spark, data_dir))


MISSING_BY_NODE_DAY_SQL = f"""
WITH d AS (SELECT sensor_id, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS d, count(*) AS n
           FROM readings WHERE {_VALID} AND strpos(sensor_id, '/') > 0 GROUP BY 1, 2),
e AS (SELECT d.*, 24 * {_E} AS ex FROM d LEFT JOIN sensors s USING (sensor_id))
SELECT {_NODE} AS node, epoch_ms(d) AS day_start, count(*) AS n_sensors, sum(n)::BIGINT AS n_valid,
       sum(ex)::BIGINT AS n_expected, sum(greatest(0, ex - n))::BIGINT AS n_short
FROM e GROUP BY 1, 2
"""


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: the data faults the detectors meet."""
    return prof.readings_quality_report(T.readings(spark, data_dir))


READINGS_QUALITY_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (sensor_id, seq) * FROM readings),
b AS (SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
             count(*) FILTER (WHERE isnan(value)) AS n_nan, count(DISTINCT seq) AS n_seq FROM readings GROUP BY 1),
p AS (SELECT sensor_id, count(*) AS n_u,
             count(DISTINCT (ts_ms, coalesce(CASE WHEN isnan(value) THEN 'nan' ELSE value::VARCHAR END, 'null'))) AS n_pairs
      FROM u GROUP BY 1),
c AS (SELECT sensor_id, count(*) FILTER (WHERE nv >= 2) AS n_conflict_ts FROM
        (SELECT sensor_id, ts_ms, count(DISTINCT value) AS nv FROM u
         WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT sensor_id, seq, max(ts_ms) AS mx FROM readings GROUP BY 1, 2),
pm AS (SELECT sensor_id, seq, max(mx) OVER (PARTITION BY sensor_id ORDER BY seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m),
l AS (SELECT r.sensor_id, count(*) FILTER (WHERE r.ts_ms < pm.before) AS n_late
      FROM u r JOIN pm USING (sensor_id, seq) GROUP BY 1)
SELECT b.sensor_id, n_rows, n_null, n_nan, (n_rows - n_seq)::BIGINT AS n_redelivered,
       (n_u - n_pairs)::BIGINT AS n_retransmitted, coalesce(n_conflict_ts, 0)::BIGINT AS n_conflict_ts,
       n_late::BIGINT AS n_late
FROM b JOIN p USING (sensor_id) JOIN l USING (sensor_id) LEFT JOIN c USING (sensor_id)
"""


def signal_reception_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, how its hourly mean signal strength goes with the number of
    readings that its other sensors got through in the same hour."""
    readings = T.readings(spark, data_dir).filter(F.col("sensor_id").contains("/"))
    is_signal = sensor_type() == "rssi"
    name = F.expr("substring(sensor_id, 1, length(sensor_id) - length(substring_index(sensor_id, '/', -1)) - 1)")
    hours = readings.groupBy(name.alias("node"), hour_start_ms().alias("ws_ms")).agg(
        F.avg(F.when(is_signal & is_finite("value"), F.col("value"))).alias("signal"),
        F.count_if(~is_signal).alias("received"))
    out = hours.filter("signal IS NOT NULL").groupBy("node").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("signal").alias("mean_signal"), F.avg("received").alias("mean_received"),
        F.try_divide(F.covar_pop("signal", "received"), F.stddev_pop("signal") * F.stddev_pop("received")).alias("r"),
        F.least(F.max("signal") - F.min("signal"), (F.max("received") - F.min("received")).cast("double")).alias("spread"))
    return out.select("node", "n_hours", "mean_signal", "mean_received",
                      F.when((F.col("n_hours") >= 3) & (F.col("spread") > 1e-9), F.col("r")).alias("correlation"))


SIGNAL_RECEPTION_EFFECT_SQL = """
WITH r AS (SELECT *, regexp_extract(sensor_id, '^(.*)/[^/]*$', 1, 's') AS node, regexp_extract(sensor_id, '[^/]*$', 0) AS type,
                  ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws FROM readings WHERE strpos(sensor_id, '/') > 0),
h AS (SELECT node, ws, avg(value) FILTER (type = 'rssi' AND isfinite(value)) AS signal,
             count(*) FILTER (type <> 'rssi') AS received FROM r GROUP BY 1, 2)
SELECT node, count(*) AS n_hours, avg(signal) AS mean_signal, avg(received) AS mean_received,
       CASE WHEN count(*) >= 3 AND max(signal) - min(signal) > 1e-9 AND max(received) > min(received)
            THEN corr(signal, received) END AS correlation
FROM h WHERE signal IS NOT NULL GROUP BY node
"""


def noisy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's noise beside that of its type.  Noise is the median, over
    hours, of the distance between an hour's quartiles, so neither trends nor
    single spikes count."""
    readings = T.readings(spark, data_dir).filter(F.col("sensor_id").contains("/") & is_finite("value"))
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)))
    hours = readings.groupBy("sensor_id", hour_start_ms().alias("ws_ms")).agg(F.count(F.lit(1)).alias("n"), quartiles.alias("q"))
    spread = F.col("q")[1] - F.col("q")[0]
    sensors = hours.filter("n >= 2").groupBy("sensor_id", sensor_type().alias("sensor_type")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.percentile(F.when(spread < 1e-9, 0.0).otherwise(spread), F.lit(0.5)).alias("noise"))
    return sensors.withColumn("type_noise", F.expr("percentile(noise, 0.5) OVER (PARTITION BY sensor_type)")).withColumn(
        "n_noisier", F.expr("count(*) OVER (PARTITION BY sensor_type ORDER BY noise "
                            "RANGE BETWEEN 1e-9D FOLLOWING AND UNBOUNDED FOLLOWING)"))


NOISY_SENSORS_SQL = """
WITH h AS (SELECT sensor_id, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS s
           FROM readings WHERE strpos(sensor_id, '/') > 0 AND isfinite(value)
           GROUP BY sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 HAVING count(*) >= 2),
n AS (SELECT sensor_id, regexp_extract(sensor_id, '[^/]*$', 0) AS sensor_type, count(*) AS n_hours,
             median(CASE WHEN s < 1e-9 THEN 0 ELSE s END) AS noise FROM h GROUP BY 1)
SELECT *, median(noise) OVER (PARTITION BY sensor_type) AS type_noise,
       (SELECT count(*) FROM n o WHERE o.sensor_type = n.sensor_type AND o.noise > n.noise + 1e-9) AS n_noisier FROM n
"""
