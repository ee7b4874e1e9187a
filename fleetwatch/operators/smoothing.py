"""Simple exponential smoothing (the level of an ARIMA(0,1,1)) fitted per
sensor window by a grid search over the smoothing weight, and the gated
forecast that uses it.

``smooth(y1..yn)``: for each weight ``a`` in 1/20, 2/20, ..., 39/20 start
with ``L = y1``; for ``i = 2..n`` add ``(yi - L)^2`` to a's error and set
``L = L + a (yi - L)``.  The weight with the smallest error (ties to the
smaller weight) gives the fitted level, its final ``L``.

A window is not gathered into one array.  Its rows are cut into chunks of
at most ``CHUNK_ROWS`` rows.  Within a chunk the recurrence is an affine map
of the level ``L0`` the chunk starts with, ``L = B L0 + A``, and the chunk's
error is a quadratic ``q0 + q1 L0 + q2 L0^2``; both are folded per chunk
(JVM-side higher-order functions) for all 39 weights at once.  The chunk
summaries of a window are then folded in order.  The first chunk starts
from ``L = y1``, so it is computed directly; a window of one chunk (most
windows) is therefore the plain recurrence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 4096
WEIGHTS = [i / 20 for i in range(1, 40)]
# Fitted-history size above which every window refits.
GATE_ROWS = 500


def hourly_finite(readings: DataFrame) -> DataFrame:
    """Rows whose value is neither null, NaN nor infinite, with ``ws_ms``, their UTC hour."""
    from fleetwatch.functions.columns import hour_start_ms, is_finite
    v = readings.filter(is_finite("value")).select("seq", "sensor_id", "ts_ms", "value")
    return v.withColumn("ws_ms", hour_start_ms("ts_ms"))


def ranked_finite(readings: DataFrame) -> DataFrame:
    """:func:`hourly_finite` with ``rk`` in the sensor's ``(ts_ms, seq)`` order."""
    from fleetwatch.operators.series import with_row_number
    return with_row_number(hourly_finite(readings), ["sensor_id"], ["ts_ms", "seq"], "rk")


def fitted_levels(rows: DataFrame, keys: list[str], index: str = "j") -> DataFrame:
    """``keys..., level``: the smoothing fit of each group's values in
    ``index`` order (``index`` is 0-based and dense within the group)."""
    chunk = F.floor(F.col(index) / CHUNK_ROWS).cast("long")
    c = rows.withColumn("_c", chunk).groupBy(*keys, "_c").agg(
        F.array_sort(F.collect_list(F.struct(F.col(index).alias("i"), F.col("value").alias("y"))))
        .alias("_ys"))
    c = c.withColumn("_ys", F.transform("_ys", lambda x: x["y"]))
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    c = c.select(*keys, "_c", "_ys", F.posexplode(weights).alias("_k", "_a"))
    first = F.col("_c") == 0
    init = F.struct(
        F.when(first, F.lit(0.0)).otherwise(F.lit(1.0)).alias("B"),
        F.when(first, F.col("_ys")[0]).otherwise(F.lit(0.0)).alias("A"),
        F.lit(0.0).alias("q0"), F.lit(0.0).alias("q1"), F.lit(0.0).alias("q2"))
    ys = F.when(first, F.slice("_ys", 2, CHUNK_ROWS)).otherwise(F.col("_ys"))
    a = F.col("_a")

    def step(acc, y):
        e = y - acc["A"]
        return F.struct(
            ((F.lit(1.0) - a) * acc["B"]).alias("B"),
            ((F.lit(1.0) - a) * acc["A"] + a * y).alias("A"),
            (acc["q0"] + e * e).alias("q0"),
            (acc["q1"] - F.lit(2.0) * e * acc["B"]).alias("q1"),
            (acc["q2"] + acc["B"] * acc["B"]).alias("q2"))

    c = c.select(*keys, "_c", "_k", "_a", F.aggregate(ys, init, step).alias("m"))
    per_w = c.groupBy(*keys, "_k", "_a").agg(
        F.array_sort(F.collect_list(F.struct("_c", "m"))).alias("_ms"))
    init2 = F.struct(F.lit(0.0).alias("L"), F.lit(0.0).alias("sse"))

    def fold(acc, x):
        m = x["m"]
        lvl = acc["L"]
        return F.struct((m["B"] * lvl + m["A"]).alias("L"),
                        (acc["sse"] + m["q0"] + m["q1"] * lvl + m["q2"] * lvl * lvl).alias("sse"))

    per_w = per_w.select(*keys, "_k", F.aggregate("_ms", init2, fold).alias("r"))
    best = per_w.groupBy(*keys).agg(F.min(F.struct(F.col("r.sse").alias("sse"), F.col("_k"),
                                                   F.col("r.L").alias("L"))).alias("b"))
    return best.select(*keys, F.col("b.L").alias("level"))


def smoothed_levels(values: np.ndarray) -> np.ndarray:
    """The same fit for every row of a table of values, for lists that are short enough to hold."""
    weights = np.array(WEIGHTS)
    level, error = np.repeat(values[:, :1], len(weights), axis=1), np.zeros((len(values), len(weights)))
    for y in values.T[1:]:
        gap = y[:, None] - level
        error += gap * gap
        level = level + weights * gap
    return level[np.arange(len(values)), error.argmin(axis=1)]


def gate_walk(windows: DataFrame, doubling: bool = True,
              init: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Walk each sensor's windows (``sensor_id, ws_ms, n``) in time order.

    With ``s`` from 0 (or ``init.s`` per sensor), a window of ``n`` rows
    refits when ``s + n > 500`` (then ``s = 500``); otherwise ``s = 2 s + n``
    (``s + n`` with ``doubling=False``).  Returns the windows with ``fit``
    and ``sensor_id, s`` after the last window.

    Only the stretch up to the first refit needs the walk: ``s`` never drops
    below 500 afterwards, so a window with rows always refits, and in a run
    of empty windows after a refit (``s = 500``) every second one refits
    with doubling and none without it.  The walk over each sensor's array of
    window sizes (one entry per hour) therefore carries only ``s`` and the
    first refit's hour, and the later refits come from window functions.
    """
    walk = windows.groupBy("sensor_id").agg(
        F.array_sort(F.collect_list(F.struct("ws_ms", "n"))).alias("_ws"))
    s0 = F.lit(0).cast("long")
    if init is not None:
        walk = walk.join(init.select("sensor_id", F.col("s").alias("_s0")), "sensor_id", "left")
        s0 = F.coalesce(F.col("_s0"), s0)
    start = F.struct(s0.alias("s"), F.lit(None).cast("long").alias("first"))

    def step(acc, x):
        fit = acc["s"] + x["n"] > GATE_ROWS
        grown = (2 * acc["s"] + x["n"]) if doubling else (acc["s"] + x["n"])
        return F.struct(F.when(fit, F.lit(GATE_ROWS).cast("long")).otherwise(grown).alias("s"),
                        F.coalesce(acc["first"], F.when(fit, x["ws_ms"])).alias("first"))

    res = walk.select("sensor_id", F.aggregate("_ws", start, step).alias("r"))
    firsts = res.select("sensor_id", F.col("r.first").alias("_first"))
    w = windows.join(firsts, "sensor_id", "left")
    # Runs of empty windows, counted from the last window that left s = 500
    # (the first refit or any later window with rows).
    order = Window.partitionBy("sensor_id").orderBy("ws_ms")
    anchor = (F.col("n") > 0) | (F.col("ws_ms") == F.col("_first"))
    w = w.withColumn("_g", F.sum(anchor.cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.row_number().over(Window.partitionBy("sensor_id", "_g").orderBy("ws_ms")) - 1
    later = ((F.col("n") > 0) | (run % 2 == 0)) if doubling else (F.col("n") > 0)
    fit = (F.when(F.col("_first").isNull() | (F.col("ws_ms") < F.col("_first")), F.lit(False))
           .when(F.col("ws_ms") == F.col("_first"), F.lit(True))
           .otherwise(later))
    w = w.withColumn("fit", fit).drop("_first", "_g")
    return w, res.select("sensor_id", F.col("r.s").alias("s"))


def forecast_windows(rows: DataFrame, doubling: bool = True, init: DataFrame | None = None,
                     windows: DataFrame | None = None,
                     materialise=None) -> tuple[DataFrame, DataFrame]:
    """Window predictions and the model after them.

    ``rows`` has ``sensor_id, ws_ms, j`` (0-based position in the window in
    row order) and ``value``, usable rows only.  ``init`` (optional) holds
    each sensor's model so far: ``sensor_id, s, level`` (level null when
    none).  ``windows`` (optional, ``sensor_id, ws_ms, n``) lists the
    windows to walk when some hold no usable rows.  ``materialise``
    (optional) stores the per-window table of fits once (for example
    written and read back) when both results are used.  Returns ``sensor_id, ws_ms, prediction`` (the level of the
    latest refit before the window, or 0 before any) and the new
    ``sensor_id, s, level`` for every sensor in ``rows`` or ``init``.
    """
    w = (windows if windows is not None
         else rows.groupBy("sensor_id", "ws_ms").agg(F.count(F.lit(1)).alias("n")))
    w, final_s = gate_walk(w, doubling, init)
    fit_rows = rows.join(w.filter("fit").select("sensor_id", "ws_ms"), ["sensor_id", "ws_ms"])
    levels = fitted_levels(fit_rows, ["sensor_id", "ws_ms"])
    w = w.join(levels, ["sensor_id", "ws_ms"], "left")
    order = Window.partitionBy("sensor_id").orderBy("ws_ms")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.last(F.when(F.col("fit"), F.col("level")), ignorenulls=True).over(upto)
    if init is not None:
        w = w.join(init.select("sensor_id", F.col("level").alias("_l0")), "sensor_id", "left")
        known = F.coalesce(known, F.col("_l0"))
    w = w.withColumn("prediction", F.coalesce(known, F.lit(0.0)))
    if materialise is not None:
        w = materialise(w)
    last_fit = w.filter("fit").groupBy("sensor_id").agg(
        F.max_by("level", "ws_ms").alias("_new"))
    model = final_s.join(last_fit, "sensor_id", "left")
    if init is not None:
        model = (init.select("sensor_id", F.col("s").alias("_s_old"), F.col("level").alias("_l_old"))
                 .join(model, "sensor_id", "full"))
        model = model.select("sensor_id", F.coalesce("s", "_s_old").alias("s"),
                             F.coalesce("_new", "_l_old").alias("level"))
    else:
        model = model.select("sensor_id", "s", F.col("_new").alias("level"))
    return w.select("sensor_id", "ws_ms", "prediction"), model


def _window_levels(value: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The fit of many windows, each of ``size`` values from ``first`` on, all weights and windows at a time."""
    order = np.argsort(-size, kind="stable")
    first, size, weights = first[order], size[order], np.array(WEIGHTS)
    level = np.repeat(value[first, None], len(weights), axis=1)
    error = np.zeros_like(level)
    with np.errstate(all="ignore"):
        for step in range(1, max(size, default=0)):
            n = np.searchsorted(-size, -step)  # windows with more rows than that
            y = value[first[:n] + step, None]
            error[:n] += (y - level[:n]) ** 2
            level[:n] = (1.0 - weights) * level[:n] + weights * y
    best = np.where(np.isnan(error), np.inf, error).argmin(axis=1)
    out = np.empty(len(first))
    out[order] = level[np.arange(len(first)), best]
    return out


def smoothing_forecast(rows: DataFrame, doubling: bool = True) -> DataFrame:
    """Every row of :func:`hourly_finite` with ``prediction``: the level fitted on
    the latest refitted window before its own, else 0 (no level yet).

    Tasks take consecutive windows with the one fitted before them, so that rows move once.
    """
    from fleetwatch.operators.lof import hourly_windows, per_chunk
    no_limit = rows.select("sensor_id").distinct().withColumn("E", F.lit(0))
    windows = hourly_windows(rows, no_limit)
    fits, _ = gate_walk(windows.select("sensor_id", "ws_ms", "n"), doubling)
    before = Window.partitionBy("sensor_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    windows = windows.join(fits.select("sensor_id", "ws_ms", "fit"), ["sensor_id", "ws_ms"]).withColumn(
        "j_idx", F.coalesce(F.last(F.when(F.col("fit"), F.col("idx")), ignorenulls=True).over(before), F.col("idx")))

    def forecast(part: pd.DataFrame) -> pd.DataFrame:
        first = np.flatnonzero(~part.duplicated("ws_ms").to_numpy())
        size = np.diff(np.append(first, len(part)))
        own = part["own"].to_numpy(bool)
        # A window's own fit serves later ones, so the chunk's last is left to the next chunk.
        fit = np.flatnonzero(part["fit"].to_numpy(bool)[first][:-1])
        levels = np.append(_window_levels(part["value"].to_numpy(), first[fit], size[fit]), 0.0)
        latest = np.searchsorted(fit, np.arange(len(first))) - 1
        part = part.assign(prediction=np.repeat(levels[latest], size))
        return part.loc[own, ["seq", "sensor_id", "ts_ms", "value", "ws_ms", "prediction"]]

    return per_chunk(rows, windows, forecast,
                     "seq long, sensor_id string, ts_ms long, value double, ws_ms long, prediction double", ["fit"])


def history_forecast(ranked: DataFrame, rows: int = GATE_ROWS) -> DataFrame:
    """Every row of :func:`hourly_finite` with ``prediction``: the level fitted on
    the last ``rows`` values before its window, null unless more rows than that
    precede the window.

    Tasks take consecutive windows with the rows before them, and fit many windows at a time.
    """
    from fleetwatch.operators.lof import per_chunk, trailing_context
    wanted = ranked.select("sensor_id").distinct().withColumn("E", F.lit(rows).cast("long"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        own, value = part["own"].to_numpy(), part["value"].to_numpy()
        first = np.flatnonzero(own & ~part.duplicated("ws_ms").to_numpy())
        level = np.full(len(first), np.nan)
        ready = np.flatnonzero(part["rk"].to_numpy()[first] > rows + 1)
        for some in np.array_split(ready, len(ready) // 1000 + 1):
            level[some] = smoothed_levels(value[first[some, None] + np.arange(-rows, 0)])
        part = part.iloc[first[0]:].assign(prediction=np.repeat(level, np.diff(np.append(first, len(part)))))
        return part[["seq", "sensor_id", "ts_ms", "value", "ws_ms", "prediction"]]

    out = per_chunk(
        ranked, trailing_context(ranked, wanted), fit, "seq long, sensor_id string, ts_ms long, value double, ws_ms long, prediction double")
    return out.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
