"""Ingest jobs: raw CSV reading lines to typed readings with a quarantine
of failing lines, per-file delivery quality, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fleetwatch.operators import cleaning
from fleetwatch.operators import ingest as I
from fleetwatch.sources import store
from fleetwatch.sources import tables as T

# The lines' fields and parse result, as SQL.
_PARSE = r"""
WITH s AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM reading_lines),
t AS (SELECT *, len(f) AS n, f[1] AS f1, f[2] AS f2,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM s),
p AS (SELECT *,
        CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match(f3, '[+-]?NaN') THEN 'NaN'::DOUBLE
             WHEN regexp_full_match(f3, '-Infinity') THEN '-Infinity'::DOUBLE
             WHEN regexp_full_match(f3, '[+]?Infinity') THEN 'Infinity'::DOUBLE
             WHEN regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(f3 AS DOUBLE) END AS v FROM t),
r AS (SELECT *, CASE WHEN n < 2 THEN 'fields' WHEN ts IS NULL THEN 'ts' WHEN n < 3 THEN 'fields'
                     WHEN v IS NULL THEN 'value' END AS reason FROM p)
"""

INGEST_READING_LINES_SQL = _PARSE + """
SELECT line_id, f1 AS sensor_id, ts AS ts_ms, v AS value FROM r WHERE reason IS NULL
"""

READING_LINE_ERRORS_SQL = _PARSE + """
SELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

READING_LINE_QUALITY_BY_FILE_SQL = _PARSE + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_good,
       count(*) FILTER (reason = 'fields') AS n_bad_fields, count(*) FILTER (reason = 'ts') AS n_bad_ts,
       count(*) FILTER (reason = 'value') AS n_bad_value,
       count(DISTINCT f1) FILTER (reason IS NULL) AS n_sensors
FROM r GROUP BY file_name
"""


def ingest(spark: SparkSession, lines: DataFrame, identity) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once and store the readings and the quarantine.

    Both tables are keyed by the identity of the input files, so a rerun on
    the same input finds them complete and leaves them as they are.
    """
    key = store.result_key("reading_lines", identity, {"parser": 1})
    good = store.load_or_compute(spark, "ingested_readings", key, lambda: I.parsed(lines))
    bad = store.load_or_compute(spark, "quarantined_lines", key, lambda: I.rejected(lines))
    return good, bad


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the raw lines that parse (stored with the
    quarantine of failing lines)."""
    lines = T.reading_lines(spark, data_dir)
    good, _ = ingest(spark, lines, store.input_identity(spark, lines))
    return good.select("line_id", "sensor_id", "ts_ms", "value")


def reading_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing line with the first rule it breaks."""
    return I.rejected(T.reading_lines(spark, data_dir))


def reading_line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and failing line counts per delivered file."""
    return I.quality_by_file(T.reading_lines(spark, data_dir))


READINGS_CSV_SCHEMA = StructType([
    StructField("sensor_id", StringType()),
    StructField("ts_ms", LongType()),
    StructField("value", DoubleType()),
])


def read_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of headerless ``sensor_id,ts_ms,value`` files, read with a
    fixed schema (no inference, no header); empty fields are null and
    ``NaN`` is NaN."""
    return (spark.read.schema(READINGS_CSV_SCHEMA)
            .option("header", "false").option("mode", "PERMISSIVE")
            .option("nullValue", "").option("nanValue", "NaN")
            .csv(folder))


def write_readings_csv(readings: DataFrame, folder: str) -> None:
    """Write readings as headerless CSV.  Rows are partitioned by sensor and
    day, so a hot sensor is written by many tasks; ids keep outer spaces."""
    (readings.select("sensor_id", "ts_ms", "value")
     .repartition("sensor_id", F.expr("ts_ms div 86400000")).sortWithinPartitions("sensor_id")
     .write.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("header", "false").option("nullValue", "").option("emptyValue", "")
     .option("maxRecordsPerFile", 1_000_000).csv(folder))


def load_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: readings written as CSV files, then read back with the
    explicit schema."""
    folder = f"{store.run_dir(spark, 'readings_csv')}/csv"
    write_readings_csv(T.readings(spark, data_dir), folder)
    return read_readings_csv(spark, folder)


LOAD_READINGS_CSV_SQL = "SELECT sensor_id, ts_ms, value FROM readings"


def stream_ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines as a stream into a readings table and a
    quarantine; the output folder is keyed by the input, so running again
    resumes from the stream's checkpoint and adds nothing twice."""
    from fleetwatch.streaming import ingest as S

    lines = T.reading_lines(spark, data_dir)
    # A file stream watches a folder or a glob; the glob names the table's
    # file (or folder) itself.
    path = f"{data_dir.rstrip('/')}/reading_lines.parque[t]"
    key = store.result_key("stream_ingest", store.input_identity(spark, lines), {"parser": 1})
    out_dir = f"{store.shared_dir(spark)}/fleetwatch/streams/ingest-{key}"
    S.start_ingest(spark, path, out_dir).awaitTermination()
    return S.ingested(spark, out_dir).select("line_id", "sensor_id", "ts_ms", "value")


STREAM_INGEST_READING_LINES_SQL = INGEST_READING_LINES_SQL


def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one usable reading per sensor and time, and all other rows with
    the reason why they were set aside; return the clean readings."""
    readings, out_dir = T.readings(spark, data_dir), store.run_dir(spark, "clean_readings_job")
    cleaning.clean(readings).write.parquet(f"{out_dir}/clean")
    cleaning.set_aside(readings).write.partitionBy("reason").parquet(f"{out_dir}/set_aside")
    return spark.read.parquet(f"{out_dir}/clean")


CLEAN_READINGS_JOB_SQL = """
WITH r AS (SELECT *, coalesce(isfinite(value) AND value <> -999, false) AS usable FROM readings)
SELECT min(seq) FILTER (usable) AS seq, sensor_id, ts_ms, first(value ORDER BY seq) FILTER (usable) AS value,
       count(*) AS n_rows, count(DISTINCT value) FILTER (usable) AS n_values
FROM r GROUP BY sensor_id, ts_ms HAVING bool_or(usable)
"""


def regular_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings on an even time grid, as forecasting models assume it."""
    out_dir = store.run_dir(spark, "regular_series_job")
    cleaning.clean(T.readings(spark, data_dir)).select("sensor_id", "ts_ms", "value").write.parquet(f"{out_dir}/clean")
    cleaning.regular_series(spark.read.parquet(f"{out_dir}/clean"), T.sensors(spark, data_dir)).write.parquet(f"{out_dir}/series")
    return spark.read.parquet(f"{out_dir}/series")


REGULAR_SERIES_JOB_SQL = f"""
WITH c AS ({CLEAN_READINGS_JOB_SQL}),
r AS (SELECT sensor_id, ts_ms AS b, value AS y, lag(ts_ms) OVER w AS a, lag(value) OVER w AS x,
             CASE WHEN period_ms > 0 THEN period_ms ELSE 10000 END AS p
      FROM c LEFT JOIN sensors USING (sensor_id) WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms)),
g AS (SELECT sensor_id, b AS t, y AS value, p FROM r WHERE b % p = 0
      UNION ALL
      SELECT sensor_id, t, x + (t - a) / (b - a) * (y - x), p
      FROM (SELECT *, unnest(range((a // p + 1) * p, b, p)) AS t FROM r WHERE b - a <= 3 * p)),
i AS (SELECT *, t // p - row_number() OVER (PARTITION BY sensor_id ORDER BY t) AS island FROM g)
SELECT sensor_id, t AS ts_ms, value, min(t) OVER (PARTITION BY sensor_id, island) AS segment_ts_ms FROM i
"""
