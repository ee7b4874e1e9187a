"""Automatic ARIMA(p, d, q) from lagged products.

A stretch of a series is summed up once, in the products of a value with the
differences before it (:func:`products`).  Everything that follows is arithmetic on
that small table, so stretches of any length are added up over many tasks, and one
task fits many short ones:

1. A Dickey-Fuller test says whether the series, or its differences, wander
   (``d`` up to 2).
2. A long autoregression gives the noise behind each value, as a fixed combination
   of the values before it.
3. Regressions on earlier values and earlier noise (Hannan and Rissanen) give the
   coefficients of any order.  A stepwise search starts from four simple orders and
   moves to neighbours while the criterion ``n log(SSE / n) + k log(n)`` falls.
   Models that grow without bound are left out.

Rows with a value that isn't finite take no part.  Series of fewer than
``SHORTEST`` values are forecast by their last value.  Readings count as evenly
spaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Autoregression terms behind the noise, highest p and q, and highest d.
LAGS, MOST, MOST_D = 10, 5, 2
SHORTEST = 12
#: Values that a fit or a forecast looks back from a value at most.
BACK = LAGS + MOST + MOST_D
#: 5 % point of the Dickey-Fuller test with a constant.
_WANDERS = -2.86
#: Forecast steps that are worked out one by one before whole blocks are.
_STEPS = 64


class Model(NamedTuple):
    """A fitted model: order, constant, coefficients of values and of noise, the autoregression behind
    the noise (its constant first), noise variance and criterion."""

    n: int
    p: int
    d: int
    q: int
    c: float
    ar: list[float]
    ma: list[float]
    behind: list[float]
    sigma2: float | None
    bic: float | None


SCHEMA = ("n BIGINT, p INT, d INT, q INT, c DOUBLE, ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>, behind ARRAY<DOUBLE>, "
          "sigma2 DOUBLE, bic DOUBLE")


def _terms(n: int) -> tuple[int, int]:
    """Terms of the long autoregression and highest p and q for a series of ``n`` values."""
    lags = min(LAGS, n // SHORTEST)
    return lags, min(MOST, (lags + 1) // 2)


def products(values: np.ndarray, n: int, first: int = 0) -> np.ndarray:
    """Products that a fit to ``n`` values needs, summed over ``values`` from place ``first`` on.

    Each place gives a one, the oldest value it looks back to, and the differences since.
    """
    back = sum(_terms(n)) + MOST_D
    first = max(first, back)
    if len(values) <= first:
        return np.zeros((back + 2, back + 2))
    with np.errstate(invalid="ignore"):
        steps = np.lib.stride_tricks.sliding_window_view(np.diff(values), back)[first - back:, ::-1]
    table = np.column_stack([np.ones(len(steps)), values[first - back:len(values) - back], steps])
    table = table[np.isfinite(table).all(axis=1)]
    return table.T @ table


def _solve(a: np.ndarray, b: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, squared errors and inverses of many regressions, from products of terms and targets."""
    size = np.einsum("ijj->ij", a)
    scale = np.sqrt(np.where(size > 0, size, 1.0))
    scale = scale[:, :, None] * scale[:, None]
    inverse = np.linalg.inv(a / scale + 1e-11 * np.eye(a.shape[1])) / scale
    found = (inverse @ b[:, :, None])[:, :, 0]
    return found, np.maximum(whole - (found * b).sum(1), 0.0), inverse


def _regress(tables: np.ndarray, terms: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`_solve` for terms and a target that are combinations of the tables' columns."""
    left = terms @ tables
    return _solve(left @ terms.T, left @ target, tables @ target @ target)


def _bounded(coefficients: np.ndarray) -> np.ndarray:
    """Whether recursions with these coefficients, one in each row, die out."""
    k, finite = coefficients.shape[1], np.isfinite(coefficients).all(1)
    if k < 2:
        return finite & (np.abs(coefficients) < 1).all(1)
    step = np.tile(np.eye(k, k=-1), (len(coefficients), 1, 1))
    step[finite, 0] = coefficients[finite]
    return finite & (np.abs(np.linalg.eigvals(step)).max(1) < 1)


def _choose(small: np.ndarray, rows: np.ndarray, start: int, most: int) -> Iterator[tuple[int, int, float, np.ndarray, float]]:
    """``p, q``, criterion, coefficients and noise variance for each series.

    ``small`` has the products of the constant (if ``start``), ``most`` earlier values, as much
    earlier noise, and the value.  All series step at once; each order is fitted to those that reach it.
    """
    m, every = len(small), np.arange(len(small))
    criterion, variance = np.full((2, m, most + 1, most + 1), np.nan)
    found = np.zeros((m, most + 1, most + 1, start + 2 * most))
    floor = 1e-14 * small[:, -1, -1] + 1e-300

    def score(at: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        inside = (p >= 0) & (p <= most) & (q >= 0) & (q <= most)
        p, q = np.where(inside, p, 0), np.where(inside, q, 0)
        new = np.isnan(criterion[at, p, q])
        for order in np.unique((p * (most + 1) + q)[new]).tolist():
            i, j = divmod(order, most + 1)
            some = np.unique(at[new & (p == i) & (q == j)])
            used = np.array([*range(start + i), *range(start + most, start + most + j)], int)
            error, part = small[some, -1, -1], np.zeros((len(some), 0))
            if len(used):
                part, error, _ = _solve(small[some[:, None, None], used[:, None], used], small[some[:, None], used, -1], error)
            error, n = np.maximum(error, floor[some]), rows[some]
            value = n * np.log(error / n) + (len(used) + 1) * np.log(n)
            good = _bounded(part[:, start:start + i]) & _bounded(-part[:, start + i:]) & ~np.isnan(value)
            criterion[some, i, j], variance[some, i, j] = np.where(good, value, np.inf), error / n
            found[some, i, j, :len(used)] = part
        return np.where(inside, criterion[at, p, q], np.inf)

    def best_of(at: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = score(np.repeat(at, orders.shape[1]), *orders.reshape(-1, 2).T).reshape(orders.shape[:2])
        first = values.argmin(1)
        return orders[np.arange(len(at)), first], values[np.arange(len(at)), first]

    best, least = best_of(every, np.tile([(0, 0), (1, 0), (0, 1), (2, 2)], (m, 1, 1)))
    open_ = every
    while len(open_):
        closer, value = best_of(open_, best[open_, None] + np.array([(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1)]))
        better = value < least[open_]
        open_ = open_[better]
        best[open_], least[open_] = closer[better], value[better]
    for i, (p, q) in enumerate(best.tolist()):
        yield p, q, least[i], found[i, p, q, :start + p + q], variance[i, p, q]


def fit_all(tables: np.ndarray, n: np.ndarray, offset: np.ndarray) -> list[Model]:
    """Choose an order for each of many series and fit it, from their :func:`products`.

    ``n`` has the series' lengths, which call for the same number of terms, and
    ``offset`` what was taken from their values.
    """
    (lags, most), rows = _terms(int(n[0])), tables[:, 0, 0]
    out = [Model(int(i), 0, 1, 0, 0.0, [], [], [0.0], None, None) for i in n]
    open_ = fitted = np.flatnonzero((rows >= 2 * lags + 4) & np.isfinite(tables).all((1, 2)) & (lags > 0))
    unit = np.eye(tables.shape[1])
    one, z = unit[:1], unit[2:]
    # Values, differences and second differences, each by age.
    series = [np.vstack([unit[1] + z[i:].sum(axis=0) for i in range(len(z) + 1)]), z, z[:-1] - z[1:]]

    def spread(at, x):
        y = tables[at] @ x
        return y @ x - y[:, 0] ** 2 / rows[at]

    d = np.zeros(len(tables), int)
    for i in range(MOST_D):
        open_ = open_[spread(open_, series[i + 1][0]) > 1e-13 * np.maximum(spread(open_, series[i][0]), 1e-300)]
        if not len(open_):
            break
        terms = np.vstack([one, series[i][1:2], series[i + 1][1:lags]])
        found, error, inverse = _regress(tables[open_], terms, series[i + 1][0])
        wide = np.sqrt(np.maximum(error, 1e-300) / np.maximum(rows[open_] - len(terms), 1) * inverse[:, 1, 1])
        open_ = open_[~(found[:, 1] / wide < _WANDERS)]
        d[open_] += 1
    for i in np.unique(d[fitted]).tolist():
        at = fitted[d[fitted] == i]
        w, constant = series[i], one[:int(i == 0)]
        start = len(constant)
        behind, _, _ = _regress(tables[at], np.vstack([constant, w[1:lags + 1]]), w[0])
        behind = behind if start else np.pad(behind, ((0, 0), (1, 0)))
        noise = [w[j] - behind[:, :1] * one - behind[:, 1:] @ w[j + 1:j + lags + 1] for j in range(1, most + 1)]
        same = [np.tile(x, (len(at), 1)) for x in (*constant, *w[1:most + 1], w[0])]
        terms = np.stack([*same[:-1], *noise, same[-1]], axis=1)
        small = terms @ tables[at] @ terms.swapaxes(1, 2)
        for k, back, (p, q, bic, found, sigma2) in zip(at.tolist(), behind, _choose(small, rows[at], start, most)):
            if np.isfinite(bic):
                ar, ma, c = found[start:start + p], found[start + p:], 0.0
                if start:
                    c = found[0] + offset[k] * (1 - ar.sum())
                    back[0] += offset[k] * (1 - back[1:].sum())
                out[k] = Model(int(n[k]), p, i, q, float(c), ar.tolist(), ma.tolist(), back.tolist(), float(sigma2), float(bic))
    return out


def fit(table: np.ndarray, n: int, offset: float = 0.0) -> Model:
    """Choose an order and fit it, from the :func:`products` of ``n`` values that ``offset`` was taken from."""
    return fit_all(table[None], np.array([n]), np.array([offset]))[0]


def fit_lists(lists: list[np.ndarray]) -> list[Model]:
    """Fit many short series that are at hand, those with as many terms at once."""
    alike, out = {}, [None] * len(lists)
    for i, values in enumerate(lists):
        alike.setdefault(_terms(len(values)), []).append(i)
    for places in alike.values():
        offset = np.array([next(iter(lists[i][np.isfinite(lists[i])]), 0.0) for i in places])
        tables = np.stack([products(lists[i] - o, len(lists[i])) for i, o in zip(places, offset)])
        for i, model in zip(places, fit_all(tables, np.array([len(lists[i]) for i in places]), offset)):
            out[i] = model
    return out


def fit_values(values: np.ndarray) -> Model:
    """Fit a short series that is at hand."""
    return fit_lists([values])[0]


def forecast(model: Model, known: np.ndarray, steps: int, skip: int = 0) -> np.ndarray:
    """Forecasts ``skip + 1`` to ``skip + steps`` steps after the ``known`` values, of which the last ``BACK + 1`` count.

    In place of values that aren't finite stand those before them.  Nothing known gives no numbers.
    """
    known = known[-BACK - 1:]
    known = known[np.isfinite(known)]
    if not len(known):
        return np.full(steps, np.nan)
    p, d, q, behind = model.p, model.d, model.q, np.asarray(model.behind)
    need = max(p, q + len(behind) - 1 if q else 1) + d
    known = np.concatenate([np.full(max(0, need - len(known)), known[0]), known])
    w = np.diff(known, d)[::-1]
    noise = [w[j] - behind[0] - behind[1:] @ w[j + 1:j + len(behind)] for j in range(q)]
    # The state holds a one, earlier values, earlier noise, and the sums that undo the differences.
    lags = max(p, 1)
    state = np.concatenate([[1.0], w[:lags], noise, [np.diff(known, i)[-1] for i in range(d - 1, -1, -1)]])
    step = np.zeros((len(state), len(state)))
    step[0, 0] = 1
    step[1, 0], step[1, 1:1 + p], step[1, 1 + lags:1 + lags + q] = model.c, model.ar, model.ma
    for i in range(2, 1 + lags):
        step[i, i - 1] = 1
    for i in range(2 + lags, 1 + lags + q):
        step[i, i - 1] = 1
    for i in range(len(state) - d, len(state)):
        step[i] = step[i - 1 if i > len(state) - d else 1]
        step[i, i] += 1
    out, wanted = np.empty(steps), -1 if d else 1
    if skip:
        state = np.linalg.matrix_power(step, skip) @ state
    block = np.empty((len(state), min(steps, _STEPS)))
    for i in range(block.shape[1]):
        state = block[:, i] = step @ state
    far = np.linalg.matrix_power(step, _STEPS) if steps > _STEPS else None
    for at in range(0, steps, _STEPS):
        out[at:at + _STEPS] = block[wanted, :steps - at]
        if at + _STEPS < steps:
            block = far @ block
    return out
