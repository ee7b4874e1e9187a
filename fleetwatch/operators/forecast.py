"""Rolling forecasts per sensor and hourly window.

Before each non-empty window the model is fitted on a history ``H`` of the
sensor's valid rows in ``(ts_ms, seq)`` order.  ``H`` starts empty; while
``|H| < E`` a window is a warm-up window and is appended to ``H`` before the
fit, so the fit already sees it.  Afterwards ``H`` keeps its length and
slides: it becomes the last ``|H|`` entries of ``H ++ W``.

Written out as a *tape* (every window in order, warm-up windows twice),
``H`` is always a stretch of consecutive tape entries.  Warm-up windows are
a leading run (``|H|`` only grows while it is below ``E``), so the tape is
the rows plus one extra copy of the first windows, at most about ``E`` plus
one window of rows per sensor.  Window-level facts come from window
functions over the small per-window table.  Tasks take consecutive windows
with the rows that their histories reach back to, so no sensor is gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators import arima
from fleetwatch.operators.joins import join_small
from fleetwatch.operators.lof import hourly_windows, locate, per_chunk, trailing_context


def history_windows(ranked: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sensor and non-empty window: ``n``, ranks ``a..b``, ``E``,
    ``warmup``, ``m`` (the fitted history's length), tape start ``P`` and
    the tape positions ``hs..he`` of the fitted history (0-based)."""
    w = hourly_windows(ranked, expected)
    before = Window.partitionBy("sensor_id").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("sensor_id")
    w = w.withColumn("_c", F.coalesce(F.sum("n").over(before), F.lit(0)))
    w = w.withColumn("warmup", F.coalesce(F.col("_c") < F.col("E"), F.lit(False)))
    tape_len = F.when(F.col("warmup"), 2 * F.col("n")).otherwise(F.col("n"))
    w = w.withColumn("P", F.coalesce(F.sum(tape_len).over(before), F.lit(0)).cast("long"))
    h_final = F.coalesce(F.sum(F.when(F.col("warmup"), F.col("n"))).over(whole), F.lit(0))
    w = w.withColumn("m", F.when(F.col("warmup"), F.col("_c") + F.col("n"))
                     .otherwise(h_final).cast("long"))
    he = F.when(F.col("warmup"), F.col("P") + F.col("n") - 1).otherwise(F.col("P") - 1)
    return (w.withColumn("he", he.cast("long"))
            .withColumn("hs", (F.col("he") - F.col("m") + 1).cast("long"))
            .drop("_c"))


def _histories(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Borders (first row, row after the last) of every window of its own that a chunk of rows holds,
    and the values of their fitted histories."""
    warm, value, own = rows["warmup"].to_numpy(bool), rows["value"].to_numpy(), rows["own"].to_numpy(bool)
    place = (rows["P"] + rows["rk"] - rows["a"]).to_numpy()
    # Warm-up windows stand on the tape twice.
    place = np.concatenate([place, (place + rows["n"].to_numpy())[warm]])
    order = np.argsort(place)
    place, tape = place[order], np.concatenate([value, value[warm]])[order]
    first = np.flatnonzero(~rows.duplicated("ws_ms").to_numpy())
    end = np.append(first[1:], len(rows))[own[first]]
    first = first[own[first]]
    reach = np.searchsorted(place, [rows["hs"].to_numpy()[first], rows["he"].to_numpy()[first] + 1])
    return first, end, [tape[i:j] for i, j in reach.T]


def _with_histories(rows: DataFrame, expected: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    windows = history_windows(rows, expected)
    windows = windows.join(locate(windows, "P", windows, "hs"), ["sensor_id", "idx"])
    return per_chunk(rows, windows, function, schema, ["P", "a", "n", "warmup", "hs", "he"])


def ar1_forecast(history: np.ndarray, steps: int) -> np.ndarray:
    """ARIMA(1,1,0) fitted by conditional least squares: the last value plus
    ``d_m * (phi + ... + phi^i)``, with ``phi = sum d_t d_(t-1) / sum d_(t-1)^2``."""
    if not len(history):
        return np.full(steps, np.nan)
    d = np.diff(history)
    below = (d[:-1] ** 2).sum()
    phi = (d[1:] * d[:-1]).sum() / below if below != 0 else 0.0
    return history[-1] + (d[-1] if len(d) else 0.0) * np.cumsum(phi ** np.arange(1, steps + 1))


def rolling_forecast(ranked: DataFrame, expected: DataFrame, automatic: bool = True) -> DataFrame:
    """Every valid row with the forecast of a model fitted on its window's history.

    With ``automatic``, an order is chosen for each window and its ``p``, ``d`` and
    ``q`` follow; otherwise all windows take (1,1,0).  Each fit sees the values of
    its own history and no others.  Null where no history is kept.
    """
    columns = ["seq", "sensor_id", "ts_ms", "value", "ws_ms", "rk"]

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        first, end, histories = _histories(rows)
        size = end - first
        with np.errstate(all="ignore"):
            if automatic:
                models = arima.fit_lists(histories)
                order = {f: np.repeat([getattr(m, f) for m in models], size) for f in "pdq"}
                predictions = [arima.forecast(m, h, n) for m, h, n in zip(models, histories, size)]
            else:
                order, predictions = {}, [ar1_forecast(h, n) for h, n in zip(histories, size)]
        missing = np.repeat([not len(h) for h in histories], size)
        return rows.loc[rows["own"], columns].assign(**order, missing=missing, prediction=np.concatenate(predictions))

    order = "p INT, d INT, q INT, " if automatic else ""
    out = _with_histories(
        ranked, expected, predict, f"seq BIGINT, sensor_id STRING, ts_ms BIGINT, value DOUBLE, ws_ms BIGINT, rk BIGINT, {order}missing BOOLEAN, prediction DOUBLE")
    return out.withColumn("prediction", F.when(~F.col("missing"), F.col("prediction"))).drop("missing")


def window_models(ranked: DataFrame, expected: DataFrame) -> DataFrame:
    """``sensor_id, ws_ms`` and the automatic model before every window that has a history."""
    def models(rows: pd.DataFrame) -> pd.DataFrame:
        first, _, histories = _histories(rows)
        with np.errstate(all="ignore"):
            found = zip(rows["ws_ms"].to_numpy()[first], histories, arima.fit_lists(histories))
        return pd.DataFrame([(rows["sensor_id"].iat[0], ws, *model) for ws, history, model in found if len(history)],
                            columns=["sensor_id", "ws_ms", *arima.Model._fields])

    return _with_histories(ranked, expected, models, f"sensor_id STRING, ws_ms BIGINT, {arima.SCHEMA}")


def _looking_back(rows: DataFrame, sensors: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                  columns: list[str], once: list[str] = []) -> DataFrame:
    """``function`` of chunks that reach back as far as a fit does, with ``columns`` of a table of sensors."""
    back = sensors.select("sensor_id", F.lit(arima.BACK).cast("long").alias("E"))
    windows = trailing_context(rows, back).join(sensors.select("sensor_id", *columns, *once), "sensor_id")
    return per_chunk(rows, windows, function, schema, columns, once)


def training_models(ranked: DataFrame, sensors: DataFrame) -> DataFrame:
    """``sensor_id``, the automatic model of its first ``n_train`` rows, and ``known``, the last of their values.

    ``sensors`` has one row per sensor with ``n_train`` and ``offset``, any ordinary
    value of the sensor.  Tasks sum up products over parts of a series, and the
    sums are added up before the fit.
    """
    def sum_up(rows: pd.DataFrame) -> pd.DataFrame:
        n, offset = int(rows["n_train"].iat[0]), rows["offset"].iat[0]
        part = rows[rows["rk"] <= n]
        if not part["own"].any():
            return pd.DataFrame(columns=["sensor_id", "n", "offset", "part", "products", "known"])
        table = arima.products(part["value"].to_numpy() - offset, n, int((~part["own"]).sum()))
        known = part["value"].to_numpy()[-arima.BACK - 1:] if part["rk"].iat[-1] == n else np.zeros(0)
        return pd.DataFrame({"sensor_id": [rows["sensor_id"].iat[0]], "n": [n], "offset": [offset],
                             "part": [rows["used_by"].iat[0]], "products": [table.ravel()], "known": [known]})

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        table = np.sum(np.stack(parts.sort_values("part")["products"].to_list()), axis=0)
        size, known = int(len(table) ** 0.5), max(parts["known"], key=len)
        model = arima.fit(table.reshape(size, size), int(parts["n"].iat[0]), parts["offset"].iat[0])
        return pd.DataFrame([(parts["sensor_id"].iat[0], *model, known)], columns=["sensor_id", *model._fields, "known"])

    parts = _looking_back(
        ranked, sensors, sum_up, "sensor_id STRING, n BIGINT, offset DOUBLE, part BIGINT, products ARRAY<DOUBLE>, known ARRAY<DOUBLE>",
        ["n_train", "offset"])
    return parts.groupBy("sensor_id").applyInPandas(choose, f"sensor_id STRING, {arima.SCHEMA}, known ARRAY<DOUBLE>")


def fixed_forecast(ranked: DataFrame, models: DataFrame, updating: bool) -> DataFrame:
    """Rows after the training part with ``step``, order and ``prediction`` of the sensor's trained model.

    Without ``updating`` all forecasts start from the end of the training part.  With
    it, they start anew at each window, from the values before the window, and
    all coefficients stay as trained.
    """
    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        model = rows[rows["own"]].iloc[0]
        trained = arima.Model(*(model[f"model_{f}"] for f in arima.Model._fields))
        value, names = rows["value"].to_numpy(), ["seq", "sensor_id", "ts_ms", "value", "ws_ms", "rk"]
        test = rows[rows["own"] & (rows["rk"] > trained.n)]
        if not len(test):
            return pd.DataFrame(columns=[*names, "step", "p", "d", "q", "prediction"])
        first = test.index[~test.duplicated("ws_ms")] if updating else test.index[:1]
        size = np.diff([*first, test.index[-1] + 1])
        skip = 0 if updating else int(test["rk"].iat[0]) - trained.n - 1
        with np.errstate(all="ignore"):
            predictions = [arima.forecast(trained, value[max(0, i - arima.BACK - 1):i] if updating else model["model_known"], n, skip)
                           for i, n in zip(first, size)]
        return test[names].assign(step=skip + 1 + test.index - np.repeat(first, size), p=trained.p, d=trained.d, q=trained.q,
                                  prediction=np.concatenate(predictions))

    models = models.select("sensor_id", *(F.col(f).alias(f"model_{f}") for f in (*arima.Model._fields, "known")))
    lists = [name for name, kind in models.dtypes if kind.startswith("array")]
    return _looking_back(
        ranked, models, predict, "seq BIGINT, sensor_id STRING, ts_ms BIGINT, value DOUBLE, ws_ms BIGINT, rk BIGINT, step BIGINT, "
                                 "p INT, d INT, q INT, prediction DOUBLE", [c for c in models.columns[1:] if c not in lists], lists)


def last_values(valid: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sensor and non-empty window of ``valid`` rows (``seq, sensor_id,
    ts_ms, value, ws_ms``), the last value ``y_m`` of the fitted history: the
    window's own in a warm-up window, the previous window's afterwards, none
    where no history is kept."""
    w = valid.groupBy("sensor_id", "ws_ms").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("value", F.struct("ts_ms", "seq")).alias("_last"))
    order = Window.partitionBy("sensor_id").orderBy("ws_ms")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    w = w.join(expected.select("sensor_id", "E"), "sensor_id", "left")
    y_m = (F.when(before < F.col("E"), F.col("_last"))
           .when(F.col("E") > 0, F.lag("_last").over(order)))
    return w.select("sensor_id", "ws_ms", y_m.alias("y_m"))


def naive_forecast(valid: DataFrame, expected: DataFrame) -> DataFrame:
    """Every valid row with the last value of its window's history."""
    out = join_small(valid, last_values(valid, expected), ["sensor_id", "ws_ms"])
    return out.select("seq", "sensor_id", "ts_ms", "value", "ws_ms", F.col("y_m").alias("prediction"))


def label_residuals(forecasts: DataFrame, thresholds: DataFrame, column: str) -> DataFrame:
    """``is_outlier = |value - prediction| > threshold`` with the sensor's
    threshold from ``thresholds[column]`` (0.5 where missing)."""
    th = thresholds.select("sensor_id", F.coalesce(F.col(column), F.lit(0.5)).alias("threshold"))
    out = join_small(forecasts, th, ["sensor_id"], "left").withColumn(
        "threshold", F.coalesce("threshold", F.lit(0.5)))
    return out.withColumn("is_outlier", F.abs(F.col("value") - F.col("prediction"))
                          > F.col("threshold"))
