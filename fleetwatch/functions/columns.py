"""Column expressions for sensor ids, validity and event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Sampling period assumed for sensors without a registered one (10 s).
DEFAULT_PERIOD_MS = 10_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(value="value") -> Column:
    """A usable measurement: neither null nor NaN."""
    v = col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_finite(value="value") -> Column:
    """Neither null, NaN nor infinite."""
    v = col(value)
    return is_valid(v) & (F.abs(v) != F.lit(float("inf")))


def sensor_type(sensor_id="sensor_id") -> Column:
    """Text after the last '/', or the whole id when it has none."""
    return F.substring_index(col(sensor_id), "/", -1)


def node(sensor_id="sensor_id") -> Column:
    """Segment just before the type; null for ids without '/'."""
    s = col(sensor_id)
    return F.when(F.instr(s, "/") > 0,
                  F.substring_index(F.substring_index(s, "/", -2), "/", 1))


def network(sensor_id="sensor_id") -> Column:
    """First segment of ids with three or more segments, else null."""
    s = col(sensor_id)
    return F.when(F.size(F.split(s, "/", -1)) >= 3, F.substring_index(s, "/", 1))


def bucket_start_ms(ts_ms, width_ms: int, origin_ms=0) -> Column:
    """Start of the half-open bucket of ``width_ms`` holding ``ts_ms``,
    counted from ``origin_ms`` (works for times before the origin too)."""
    t = col(ts_ms)
    o = origin_ms if isinstance(origin_ms, Column) else F.lit(origin_ms)
    return t - F.pmod(t - o, F.lit(width_ms))


def hour_start_ms(ts_ms="ts_ms") -> Column:
    return bucket_start_ms(ts_ms, HOUR_MS)


def day_start_ms(ts_ms="ts_ms") -> Column:
    return bucket_start_ms(ts_ms, DAY_MS)


def to_ts(ms) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col(ms))


def half_even_seconds(delta_ms) -> Column:
    """Milliseconds to whole seconds, rounded half to even."""
    return F.bround(col(delta_ms).cast("double") / 1000.0, 0)


def expected_per_window(period_ms, width_ms: int = HOUR_MS) -> Column:
    """E = floor(width / period): readings a window should hold."""
    p = F.coalesce(col(period_ms), F.lit(DEFAULT_PERIOD_MS))
    return F.floor(F.try_divide(F.lit(width_ms), p)).cast("long")
