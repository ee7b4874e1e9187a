"""Transmission-gap jobs: gaps, histograms, dominant periods, delays and
fleet-level regularity reports.

A gap is the time in whole seconds (rounded half to even) since the same
sensor's previous row in ``(ts_ms, seq)`` order; the first row's gap is
null.  All rows count, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import HOUR_MS, day_start_ms, hour_start_ms, to_ts
from fleetwatch.operators import gaps as G
from fleetwatch.operators import profiling as prof
from fleetwatch.operators import tukey as tk
from fleetwatch.operators.windows import window_grid, with_expected
from fleetwatch.sources import tables as T

_HOUR = "ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000"
_DAY = "ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000"
# Gaps of every row, as SQL.
_GAPS = """
SELECT seq, sensor_id, ts_ms, value,
       round_even((ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq)) / 1000.0, 0)::DOUBLE AS gap_s
FROM readings
"""
_HIST = f"SELECT sensor_id, gap_s, count(*) AS n FROM ({_GAPS}) WHERE gap_s IS NOT NULL GROUP BY 1, 2"
_DOMINANT = f"""
SELECT sensor_id, gap_s AS period_s, n AS n_period, tot AS n_gaps, n / tot AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, gap_s) AS r,
         sum(n) OVER (PARTITION BY sensor_id)::BIGINT AS tot FROM ({_HIST}))
WHERE r = 1
"""


def gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.transmission_gaps(T.readings(spark, data_dir))


def transmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the seconds since its sensor's previous reading."""
    return gaps(spark, data_dir).select("seq", "sensor_id", "ts_ms", "value", "gap_s")


TRANSMISSION_GAPS_SQL = _GAPS


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct gap and sensor over the whole series."""
    return G.gap_histogram(gaps(spark, data_dir))


GAP_HISTOGRAM_SQL = _HIST


def window_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap counts per sensor and UTC hour (gaps cross window edges)."""
    return G.window_gap_histogram(gaps(spark, data_dir))


WINDOW_GAP_HISTOGRAM_SQL = f"""
SELECT sensor_id, epoch_ms({_HOUR}) AS window_start, gap_s, count(*) AS n
FROM ({_GAPS}) WHERE gap_s IS NOT NULL GROUP BY 1, 2, 3
"""


def window_gap_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered gap list of every hourly window, empty windows included."""
    g = gaps(spark, data_dir).withColumn("ws_ms", hour_start_ms("ts_ms"))
    # Copies tie on (ts_ms, seq); the first of them carries the real gap and
    # the rest 0, so ties sort by gap descending (a null first gap first).
    tie = F.coalesce(-F.col("gap_s"), F.lit(float("-inf")))
    lists = g.groupBy("sensor_id", "ws_ms").agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", "seq", tie.alias("_t"), "gap_s"))).alias("_l"))
    spans = g.groupBy("sensor_id").agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"))
    out = window_grid(spans).join(lists, ["sensor_id", "ws_ms"], "left")
    return out.select(
        "sensor_id", to_ts("ws_ms").alias("window_start"),
        to_ts(F.col("ws_ms") + HOUR_MS).alias("window_end"),
        F.coalesce(F.transform("_l", lambda x: x["gap_s"]), F.array().cast("array<double>"))
        .alias("gaps"))


WINDOW_GAP_LISTS_SQL = f"""
WITH g AS ({_GAPS}),
l AS (SELECT sensor_id, {_HOUR} AS ws, list(gap_s ORDER BY ts_ms, seq, gap_s DESC NULLS FIRST) AS gaps FROM g GROUP BY 1, 2),
sp AS (SELECT sensor_id, min(ts_ms) AS lo, max(ts_ms) AS hi FROM readings GROUP BY 1),
w AS (SELECT sensor_id, unnest(range(lo - ((lo % 86400000) + 86400000) % 86400000,
                                     hi - ((hi % 3600000) + 3600000) % 3600000 + 1, 3600000)) AS ws FROM sp)
SELECT w.sensor_id, epoch_ms(w.ws) AS window_start, epoch_ms(w.ws + 3600000) AS window_end,
       coalesce(gaps, []::DOUBLE[]) AS gaps
FROM w LEFT JOIN l USING (sensor_id, ws)
"""


def dominant_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's most frequent gap and its share."""
    return G.dominant_period(G.gap_histogram(gaps(spark, data_dir)))


DOMINANT_PERIOD_SQL = _DOMINANT


def delayed_transmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than twice the dominant period after the previous one."""
    g = gaps(spark, data_dir)
    dom = G.dominant_period(G.gap_histogram(g)).select("sensor_id", "period_s")
    out = g.join(dom, "sensor_id").filter(F.col("gap_s") > 2 * F.col("period_s"))
    return out.select("seq", "sensor_id", "ts_ms", "gap_s", "period_s")


DELAYED_TRANSMISSIONS_SQL = f"""
SELECT seq, g.sensor_id, ts_ms, gap_s, period_s
FROM ({_GAPS}) g JOIN ({_DOMINANT}) d USING (sensor_id) WHERE gap_s > 2 * period_s
"""


def network_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact gap percentiles per network, from per-sensor gap histograms."""
    hist = G.gap_histogram(gaps(spark, data_dir))
    nets = T.sensors(spark, data_dir).select("sensor_id", F.col("network").alias("_net"))
    h = (hist.join(nets, "sensor_id", "left")
         .withColumn("network", F.coalesce("_net", F.lit("unknown"))))
    per_net = h.groupBy("network", "gap_s").agg(F.sum("n").alias("n"))
    sensors_per_net = h.groupBy("network").agg(F.count_distinct("sensor_id").alias("n_sensors"))
    pct = G.percentiles_from_histogram(per_net, ["network"], [0.5, 0.95], ["p50_s", "p95_s"])
    return pct.join(sensors_per_net, "network").select("network", "n_sensors", "n_gaps", "p50_s",
                                                      "p95_s")


NETWORK_GAP_PROFILE_SQL = f"""
SELECT coalesce(s.network, 'unknown') AS network, count(DISTINCT g.sensor_id) AS n_sensors,
       count(*) AS n_gaps, quantile_cont(gap_s, 0.5) AS p50_s, quantile_cont(gap_s, 0.95) AS p95_s
FROM ({_GAPS}) g LEFT JOIN sensors s USING (sensor_id) WHERE gap_s IS NOT NULL GROUP BY 1
"""


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate gap percentiles per sensor from mergeable sketches."""
    return G.approx_gap_quantiles(gaps(spark, data_dir))


def registry_period_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors whose observed period is more than 10% off."""
    dom = G.dominant_period(G.gap_histogram(gaps(spark, data_dir)))
    reg = T.sensors(spark, data_dir).select("sensor_id", F.col("period_ms").cast("long"))
    out = dom.join(reg, "sensor_id").filter(F.col("period_ms").isNotNull())
    out = out.filter(F.abs(F.col("period_s") * 1000 - F.col("period_ms")) > 0.1 * F.col("period_ms"))
    return out.select("sensor_id", "period_ms", "period_s", "share")


REGISTRY_PERIOD_MISMATCH_SQL = f"""
SELECT d.sensor_id, s.period_ms, period_s, share
FROM ({_DOMINANT}) d JOIN sensors s USING (sensor_id)
WHERE s.period_ms IS NOT NULL AND abs(period_s * 1000 - s.period_ms) > 0.1 * s.period_ms
"""

# One UTC day (2026-02-10) of the fleet's data for side-by-side histograms.
COMPARE_DAY_START_MS = 1_770_681_600_000
COMPARE_DAY_END_MS = 1_770_768_000_000


def compare_gap_histograms(spark: SparkSession, data_dir: str, kind: str = "temp",
                           start_ms: int = COMPARE_DAY_START_MS,
                           end_ms: int = COMPARE_DAY_END_MS) -> DataFrame:
    """Zero-filled gap histograms of all sensors of one type over one range,
    in long form: one row per (gap, sensor) for every gap any of them shows.

    Gaps are computed on whole series before the time filter.  The set of
    distinct gaps is bounded: gaps are whole seconds, and only a sensor's
    first row in the range can hold a gap longer than the range itself.
    It is attached to every sensor row as one scalar subquery result and
    exploded there; unlike a pivot on sensor ids, nothing limits the number
    of sensors or passes their list through the driver.
    """
    r = prof.select_sensors(T.readings(spark, data_dir), sensor_type_name=kind)
    g = prof.time_range(G.transmission_gaps(r), start_ms, end_ms).filter(F.col("gap_s").isNotNull())
    hist = G.gap_histogram(g)
    all_gaps = hist.agg(F.array_sort(F.collect_set("gap_s"))).scalar()
    grid = hist.select("sensor_id").distinct().select("sensor_id", F.explode(all_gaps).alias("gap_s"))
    out = grid.join(hist, ["sensor_id", "gap_s"], "left")
    return out.select("gap_s", "sensor_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


COMPARE_GAP_HISTOGRAMS_SQL = f"""
WITH k AS (SELECT * FROM ({_GAPS}) WHERE regexp_extract(sensor_id, '[^/]*$', 0) = 'temp'
           AND ts_ms >= {COMPARE_DAY_START_MS} AND ts_ms < {COMPARE_DAY_END_MS} AND gap_s IS NOT NULL),
s AS (SELECT DISTINCT sensor_id FROM k), gg AS (SELECT DISTINCT gap_s FROM k),
c AS (SELECT sensor_id, gap_s, count(*) AS n FROM k GROUP BY 1, 2)
SELECT gg.gap_s, s.sensor_id, coalesce(c.n, 0) AS n
FROM gg CROSS JOIN s LEFT JOIN c ON c.sensor_id = s.sensor_id AND c.gap_s = gg.gap_s
"""


def transmission_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest day per sensor, that day's busiest hour, and the gap
    histogram inside that hour (gaps from the whole series)."""
    g = gaps(spark, data_dir).withColumn("_d", day_start_ms("ts_ms")).withColumn(
        "_h", hour_start_ms("ts_ms"))
    daily = g.groupBy("sensor_id", "_d").agg(F.count(F.lit(1)).alias("n"))
    top_day = daily.withColumn("_r", F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("n"), "_d"))).filter("_r = 1")
    hourly = (g.join(top_day.select("sensor_id", "_d"), ["sensor_id", "_d"])
              .groupBy("sensor_id", "_d", "_h").agg(F.count(F.lit(1)).alias("n")))
    top_hour = hourly.withColumn("_r", F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("n"), "_h"))).filter("_r = 1")
    rows = g.join(top_hour.select("sensor_id", "_d", "_h"), ["sensor_id", "_d", "_h"])
    hist = (rows.filter(F.col("gap_s").isNotNull()).groupBy("sensor_id", "_d", "_h", "gap_s")
            .agg(F.count(F.lit(1)).alias("n")))
    return hist.select("sensor_id", to_ts("_d").alias("day_start"), to_ts("_h").alias("hour_start"),
                       "gap_s", "n")


TRANSMISSION_PROFILE_JOB_SQL = f"""
WITH g AS (SELECT *, {_DAY} AS d, {_HOUR} AS h FROM ({_GAPS})),
td AS (SELECT sensor_id, d FROM (SELECT sensor_id, d, row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, d) AS r
                                 FROM g GROUP BY 1, 2) WHERE r = 1),
th AS (SELECT sensor_id, d, h FROM (SELECT g.sensor_id, g.d, h, row_number() OVER (PARTITION BY g.sensor_id ORDER BY count(*) DESC, h) AS r
                                    FROM g JOIN td USING (sensor_id, d) GROUP BY 1, 2, 3) WHERE r = 1)
SELECT sensor_id, epoch_ms(d) AS day_start, epoch_ms(h) AS hour_start, gap_s, count(*) AS n
FROM g JOIN th USING (sensor_id, d, h) WHERE gap_s IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def fleet_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per sensor: volume, span, period, outages, Tukey
    outliers and missing readings."""
    readings = T.readings(spark, data_dir)
    sensors = T.sensors(spark, data_dir)
    span = prof.series_span(readings).select("sensor_id", "n_rows", "n_valid", "first_ts_ms",
                                             "last_ts_ms")
    dom = G.dominant_period(G.gap_histogram(G.transmission_gaps(readings))).select(
        "sensor_id", "period_s")
    days = readings.groupBy("sensor_id").agg(
        F.count_distinct(day_start_ms("ts_ms")).alias("n_days"))
    outages = prof.outage_windows(readings).groupBy("sensor_id").agg(
        F.sum("n_hours").alias("_oh"))
    lab = tk.label(readings)
    summary = tk.window_summary(lab, with_expected(readings.select("sensor_id").distinct(), sensors))
    rep = tk.sensor_report(summary).select("sensor_id", F.col("n_out").alias("_o"),
                                           F.col("n_miss").alias("_m"), "pct_out")
    out = (span.join(dom, "sensor_id", "left").join(days, "sensor_id")
           .join(outages, "sensor_id", "left").join(rep, "sensor_id", "left"))
    return out.select(
        "sensor_id", "n_rows", "n_valid", "first_ts_ms", "last_ts_ms", "period_s",
        F.col("n_days").cast("long"), F.coalesce("_oh", F.lit(0)).cast("long").alias("outage_hours"),
        F.coalesce("_o", F.lit(0)).cast("long").alias("n_out"),
        F.coalesce("_m", F.lit(0)).cast("long").alias("n_miss"), "pct_out")


def _fleet_health_sql() -> str:
    from fleetwatch.plans.profiling import OUTAGE_WINDOWS_SQL, SERIES_SPAN_SQL
    from fleetwatch.plans.tukey import TUKEY_SENSOR_REPORT_SQL
    return f"""
WITH sp AS ({SERIES_SPAN_SQL}), dp AS ({_DOMINANT}),
dd AS (SELECT sensor_id, count(DISTINCT {_DAY}) AS n_days FROM readings GROUP BY 1),
ow AS (SELECT sensor_id, sum(n_hours) AS oh FROM ({OUTAGE_WINDOWS_SQL}) GROUP BY 1),
tr AS ({TUKEY_SENSOR_REPORT_SQL})
SELECT sp.sensor_id, sp.n_rows, sp.n_valid, sp.first_ts_ms, sp.last_ts_ms, dp.period_s,
       dd.n_days, coalesce(ow.oh, 0)::BIGINT AS outage_hours, coalesce(tr.n_out, 0)::BIGINT AS n_out,
       coalesce(tr.n_miss, 0)::BIGINT AS n_miss, tr.pct_out
FROM sp LEFT JOIN dp USING (sensor_id) JOIN dd USING (sensor_id) LEFT JOIN ow USING (sensor_id)
LEFT JOIN tr USING (sensor_id)
"""


FLEET_HEALTH_REPORT_SQL = _fleet_health_sql()
