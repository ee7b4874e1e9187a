"""Parsing raw CSV reading lines with built-in column expressions.

A line is split at every comma and trailing empty fields are dropped.  It
parses when it has at least three fields, the second is a 64-bit integer
written with ASCII digits and an optional sign, and the third, trimmed of
control characters and spaces (code points up to U+0020), is a decimal
number with optional sign, point and exponent, or exactly ``NaN`` or
``Infinity`` with an optional sign.  Later fields are ignored.  The first
field is the sensor id exactly as written.

Failing lines get the first rule they break, checked in the order: fewer
than 2 fields (``fields``), bad time (``ts``), fewer than 3 fields
(``fields``), bad value (``value``).  Everything stays inside whole-stage
code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPECIAL = r"^[+-]?(NaN|Infinity)\z"
_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def with_parse(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``sensor_id, ts_ms, value`` (null unless the line parses) and
    ``reason`` (null when it parses, else ``fields``, ``ts`` or ``value``)."""
    fields = F.split(F.regexp_replace(F.col(line), r",+\z", ""), ",", -1)
    n = F.size(fields)
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    f3 = F.regexp_replace(F.get(fields, 2), _EDGES, "")
    ts = F.when(f2.rlike(_INT), f2.try_cast("long"))
    special = f3.rlike(_SPECIAL)
    number = f3.rlike(_DECIMAL)
    value = (F.when(special & f3.contains("NaN"), F.lit(float("nan")))
             .when(special & f3.startswith("-"), F.lit(float("-inf")))
             .when(special, F.lit(float("inf")))
             .when(number, f3.try_cast("double")))
    reason = (F.when(n < 2, F.lit("fields"))
              .when(ts.isNull(), F.lit("ts"))
              .when(n < 3, F.lit("fields"))
              .when(~(special | number), F.lit("value")))
    ok = reason.isNull()
    return (lines.withColumn("reason", reason)
            .withColumn("sensor_id", F.when(ok, f1))
            .withColumn("ts_ms", F.when(ok, ts))
            .withColumn("value", F.when(ok, value)))


def parsed(lines: DataFrame) -> DataFrame:
    """``line_id, sensor_id, ts_ms, value`` of the lines that parse."""
    return (with_parse(lines).filter(F.col("reason").isNull())
            .select("line_id", "sensor_id", "ts_ms", "value"))


def rejected(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, line, reason`` of the lines that fail."""
    return (with_parse(lines).filter(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, good lines, failures per reason and distinct good ids.

    One aggregation per file; the distinct-id count is exact and partial per
    task before the shuffle on ``file_name``.
    """
    p = with_parse(lines)
    r = F.col("reason")
    out = p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(r.isNull(), 1)).alias("n_good"),
        F.count(F.when(r == "fields", 1)).alias("n_bad_fields"),
        F.count(F.when(r == "ts", 1)).alias("n_bad_ts"),
        F.count(F.when(r == "value", 1)).alias("n_bad_value"),
        F.count_distinct(F.when(r.isNull(), F.col("sensor_id"))).alias("n_sensors"))
    return out.select("file_name", *[F.col(c).cast("long") for c in
                                     ["n_lines", "n_good", "n_bad_fields", "n_bad_ts",
                                      "n_bad_value", "n_sensors"]])
