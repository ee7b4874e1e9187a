"""Local Outlier Factor with any number of neighbours, exact, for every sensor at once.

Points live in (time, value) space: ``(ts_ms * time_scale, value)`` with
Euclidean distance.  With k neighbours (at most all other points),

* ``near(a)`` are a's k nearest other points (ties to the earlier point in
  ``(ts_ms, seq)`` order) and ``kdist(a)`` is the distance of the last of them;
* ``lrd(a) = 1 / (mean over b in near(a) of max(kdist(b), d(a, b)) + 1e-10)``;
* ``lof(a) = (mean over b in near(a) of lrd(b)) / lrd(a)``; a group with one
  point has no lof.

Whole series: a task takes a whole sensor, or a stretch of a very long one with the
stretches before and after it, and finds neighbours in time order and in value
order rather than by all pairs.  A point closer than those found would lie
within their distance both in time and in value, so a search ends as soon as either
order rules it out.  The few points whose neighbours may lie beyond the
stretches are searched for by rank over their whole series: the result is exact,
not approximate.  One search with the largest k serves all smaller ones.

Windows with a history: each task takes consecutive windows of a sensor with the
rows that their histories reach back to, so hardly any row is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import DAY_MS, hour_start_ms, is_valid
from fleetwatch.operators.joins import hot_keys, join_small
from fleetwatch.operators.series import block_ends, block_of, with_neighbours, with_row_number
from fleetwatch.sources import store

# Points compared on each side in the first pass.
DEFAULT_WIDTH = 8
# lof above this is an outlier.
LOF_CUTOFF = 1.5
_EPS = 1e-10
# Rows of a sensor that one task takes, in so many blocks, besides a block on either side.
_STRETCH_ROWS, _STRETCH_BLOCKS = 200_000, 4
# Candidates of one point that are gathered in one place.
_GATHERED = 1024
# Rows of consecutive windows that one task takes, rows whose work a window adds, and distances held at once.
_CHUNK_ROWS, _WINDOW_ROWS, _DISTANCES = 50_000, 100, 4_000_000
# Entries of windows' lists that are scored at once.
_LISTED_ROWS = 500_000


def _dist(ts_a: Column, v_a: Column, ts_b: Column, v_b: Column, time_scale: float) -> Column:
    dt = (ts_a - ts_b).cast("double")
    if time_scale != 1.0:
        dt = dt * F.lit(time_scale)
    dv = v_a - v_b
    return F.sqrt(dt * dt + dv * dv)


def _time_gap(ts_a: Column, ts_b: Column, time_scale: float) -> Column:
    dt = F.abs(ts_a - ts_b).cast("double")
    return dt * F.lit(time_scale) if time_scale != 1.0 else dt


def _smallest(candidates: Column, k: int) -> Column:
    """The k smallest of an array of ``struct(d, rk)``, in order."""
    if k == 1:
        return F.slice(F.array_compact(F.array(F.array_min(candidates))), 1, 1)
    return F.slice(F.array_sort(candidates), 1, k)


def nearest_neighbours(points: DataFrame, keys: Sequence[str], k: int = 1, time_scale: float = 1.0,
                       width: int = DEFAULT_WIDTH, block_rows: int | None = None) -> DataFrame:
    """``keys..., rk, near`` for every point: its k nearest others as ``struct(d, rk)``, nearest first.

    ``points`` has ``keys``, a rank ``rk`` without gaps within the keys that
    increases in ``(ts_ms, seq)``, ``ts_ms`` and ``value``.
    """
    keys, width = list(keys), max(width, k)
    kw = {} if block_rows is None else {"block_rows": block_rows}
    nb = with_neighbours(points.select(*keys, "rk", "ts_ms", "value"), keys, ["rk"],
                         ["rk", "ts_ms", "value"], before=width, after=width, **kw)
    ts, v = F.col("ts_ms"), F.col("value")
    scored = F.transform(F.concat("_prev", "_next"), lambda c: F.struct(
        _dist(ts, v, c["ts_ms"], c["value"], time_scale).alias("d"), c["rk"].alias("rk")))
    nb = nb.withColumn("near", _smallest(scored, k))
    last = F.try_element_at("near", F.lit(k))["d"]
    prev_done = (F.size("_prev") < width) | (
        _time_gap(ts, F.try_element_at("_prev", F.lit(1))["ts_ms"], time_scale) > last)
    next_done = (F.size("_next") < width) | (
        _time_gap(ts, F.try_element_at("_next", F.lit(-1))["ts_ms"], time_scale) > last)
    # Materialise the first pass once (reliably, in the shared checkpoint
    # folder): both the settled points and the search for the rest read it.
    store.shared_dir(points.sparkSession)
    first = nb.select(*keys, "rk", "ts_ms", "value", "near",
                      (prev_done & next_done).alias("_done")).checkpoint(eager=True)
    settled = first.filter("_done").select(*keys, "rk", "near")
    open_ = first.filter(~F.col("_done")).select(*keys, "rk", "ts_ms", "value")
    return settled.unionByName(_widen(points, open_, keys, k, time_scale, 4 * width))


def _widen(points: DataFrame, open_: DataFrame, keys: list[str], k: int, time_scale: float,
           span: int) -> DataFrame:
    """Exact neighbours of the unsettled points by a rank join over
    ``rk +- span``, widened fourfold until every point is settled.  Only
    the few unsettled points are expanded, each by ``2 * span`` ranks."""
    pts = points.select(*keys, F.col("rk").alias("c_rk"), F.col("ts_ms").alias("c_ts"),
                        F.col("value").alias("c_v"))
    sizes = points.groupBy(*keys).agg(F.min("rk").alias("_first"), F.max("rk").alias("_n"))
    point = [*keys, "rk", "ts_ms", "value", "_first", "_n"]
    parts = []
    while open_.take(1):
        q = open_.join(sizes, keys).withColumn(
            "c_rk", F.explode(F.sequence(F.greatest(F.col("rk") - span, F.col("_first")),
                                         F.least(F.col("rk") + span, F.col("_n")))))
        q = q.filter(F.col("c_rk") != F.col("rk")).join(pts, [*keys, "c_rk"])
        d = _dist(F.col("ts_ms"), F.col("value"), F.col("c_ts"), F.col("c_v"), time_scale)
        # Each stretch of candidates keeps its k nearest before they meet.
        some = q.groupBy(*point, F.floor(F.col("c_rk") / _GATHERED).alias("_part")).agg(
            _smallest(F.collect_list(F.struct(d.alias("d"), F.col("c_rk").alias("rk"))), k).alias("near"),
            F.min("c_ts").alias("_lo_ts"), F.max("c_ts").alias("_hi_ts"))
        agg = some.groupBy(*point).agg(
            _smallest(F.flatten(F.collect_list("near")), k).alias("near"),
            F.min("_lo_ts").alias("_lo_ts"), F.max("_hi_ts").alias("_hi_ts"))
        last = F.try_element_at("near", F.lit(k))["d"]
        # A side is settled when the span reaches the group's edge, or when
        # its farthest candidate is farther in time than the k-th distance.
        lo_done = (F.col("rk") - span <= F.col("_first")) | (
            _time_gap(F.col("ts_ms"), F.col("_lo_ts"), time_scale) > last)
        hi_done = (F.col("rk") + span >= F.col("_n")) | (
            _time_gap(F.col("ts_ms"), F.col("_hi_ts"), time_scale) > last)
        agg = agg.withColumn("_done", lo_done & hi_done).checkpoint(eager=True)
        parts.append(agg.filter("_done").select(*keys, "rk", "near"))
        open_ = agg.filter(~F.col("_done")).select(*keys, "rk", "ts_ms", "value")
        span *= 4
    out = open_.select(*keys, "rk", F.lit(None).cast("array<struct<d: double, rk: bigint>>").alias("near"))
    for part in parts:
        out = out.unionByName(part)
    return out


def _factors_by_rank(points: DataFrame, keys: list[str], ks: list[int], time_scale: float,
                     width: int = DEFAULT_WIDTH) -> DataFrame:
    """:func:`lof_factors` of series with points whose neighbours may be anywhere in them.

    Two joins on ``(keys, rank)`` bring each point its neighbours' k-distances
    and then their local reachability densities.
    """
    columns = points.columns
    points = points if "rk" in columns else with_row_number(points, keys, ["ts_ms", "seq"], "rk")
    # The points feed the neighbour search, its widening and the final
    # join; materialise them once in the shared checkpoint folder.
    store.shared_dir(points.sparkSession)
    points = points.checkpoint(eager=True)
    near = nearest_neighbours(points, keys, max(ks), time_scale, width)
    links = near.select(*keys, "rk", F.posexplode("near").alias("j", "n")).select(
        *keys, "rk", "j", F.col("n")["d"].alias("d"), F.col("n")["rk"].alias("b"))
    one = max(ks) == 1

    def mean(table: DataFrame, values: list[Column], name: str) -> DataFrame:
        """Per point, the means of ``values`` over its first k neighbours."""
        if one:
            return table.select(*keys, "rk", F.array(*values).alias(name))
        return table.groupBy(*keys, "rk").agg(
            F.array(*(F.avg(F.when(F.col("j") < k, v)) for k, v in zip(ks, values))).alias(name))

    kdist = near.select(*keys, F.col("rk").alias("b"), F.transform("near", lambda n: n["d"]).alias("_ds"))
    reach = [F.greatest(F.element_at("_ds", F.least(F.lit(k), F.size("_ds"))), F.col("d")) for k in ks]
    lrd = mean(links.join(kdist, [*keys, "b"]), reach, "_r").select(
        *keys, "rk", F.transform("_r", lambda r: F.lit(1.0) / (r + F.lit(_EPS))).alias("_lrd"))
    theirs = lrd.select(*keys, F.col("rk").alias("b"), F.col("_lrd").alias("_l"))
    around = mean(links.join(theirs, [*keys, "b"]), [F.col("_l")[i] for i in range(len(ks))], "_around")
    factors = lrd.join(around, [*keys, "rk"]).select(*keys, "rk", F.zip_with(
        "_around", "_lrd", lambda a, own: F.when(own == 0, F.lit(float("inf")))  # infinitely far from all others
        .otherwise(a / own)).alias("lofs"))
    return points.join(factors, [*keys, "rk"], "left").select(*columns, "lofs")


def _nearest(ts: np.ndarray, value: np.ndarray, k: int, time_scale: float = 1.0, more_before: bool = False,
             more_after: bool = False, by_time: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and distances of every entry's k nearest others in a list in time order, and whether they are certain.

    They are uncertain where a closer entry may lie before or after the list
    (``more_before``, ``more_after``).  Looks at more and more entries around each one,
    by time and then also by value, until no closer one can follow.  ``by_time`` leaves
    out the search by value, and entries that would need it uncertain.
    """
    n, plain = len(ts), k == 1 and bool((np.abs(value) < 1e150).all())
    near, dist, certain = np.zeros((n, k), np.int64), np.zeros((n, k)), np.zeros(n, bool)
    by_value, left, width = None, np.arange(n), k + 1
    while len(left):
        if by_time and width > 128 * k:
            break
        if width > 8 * k and by_value is None and not by_time:
            by_value = np.argsort(value, kind="stable")
            place = np.empty(n, np.int64)
            place[by_value] = np.arange(n)
        steps = np.concatenate([np.arange(-width, 0), np.arange(1, width + 1)])
        open_ = []
        for some in np.array_split(left, len(left) * len(steps) // _DISTANCES + 1):
            for order in [None] if by_value is None else [None, by_value]:
                i, along, scale = (some, ts, time_scale) if order is None else (place[some], value[order], 1.0)
                at = i[:, None] + steps
                inside = (at >= 0) & (at < n)
                at = np.clip(at, 0, n - 1)
                if order is not None:
                    # Ties go to the earlier entry.
                    at = np.sort(np.where(inside, order[at], n), axis=1)
                    inside, at = at < n, np.minimum(at, n - 1)
                dt, dv = (ts[at] - ts[some, None]) * float(time_scale), value[at] - value[some, None]
                d = np.where(inside, np.sqrt(dt * dt + dv * dv), np.inf if plain else np.nan)
                best = d.argmin(1)[:, None] if plain else np.argsort(d, axis=1, kind="stable")[:, :k]
                near[some], dist[some] = np.take_along_axis(at, best, 1), np.take_along_axis(d, best, 1)
                last = dist[some, -1]
                before = (i < width) | ((along[i] - along[np.maximum(i - width, 0)]) * scale > last)
                after = (i + width >= n) | ((along[np.minimum(i + width, n - 1)] - along[i]) * scale > last)
                done = before & after
                certain[some] = done & (((ts[some] - ts[0]) * time_scale > last) | (not more_before)) & (
                    ((ts[-1] - ts[some]) * time_scale > last) | (not more_after))
                some = some[~done]
            open_.append(some)
        left, width = np.concatenate(open_), 4 * width
    return near, dist, certain


def _factors(near: np.ndarray, dist: np.ndarray) -> np.ndarray:
    """LOF from every entry's nearest others and their distances."""
    density = 1.0 / (np.maximum(dist[near, -1], dist).mean(1) + _EPS)
    return np.where(density == 0, np.inf, density[near].mean(1) / np.where(density == 0, 1, density))


def _score_stretch(rows: pa.Table, ks: list[int], time_scale: float) -> pa.Table:
    """A whole series with ``lofs``, or a stretch's own rows with ``lofs``, null where they are uncertain, and ``certain``."""
    ts, seq, value = (rows[c].to_numpy() for c in ("ts_ms", "seq", "value"))
    cut = "_own" in rows.column_names
    more = [rows[c][0].as_py() for c in ("_before", "_after")] if cut else [False, False]
    order = np.lexsort((seq, ts))
    ts, value, n = ts[order], value[order], len(ts)
    lofs, certain = np.full((n, len(ks)), np.nan), np.ones(n, bool)
    most = min(max(ks), n - 1)
    # An infinite value is infinitely far from all others and nobody's neighbour, unless there are too few finite ones.
    used = np.flatnonzero(np.isfinite(value))
    if len(used) <= most:
        used = np.arange(n)
    lofs[:] = np.inf
    if most > 0:
        with np.errstate(all="ignore"):
            near, dist, sure = _nearest(ts[used], value[used], most, time_scale, *more)
            for i, k in enumerate(ks):
                lofs[used, i] = _factors(near[:, :k], dist[:, :k])
        # A factor depends on the neighbours' neighbours and on theirs.
        for _ in range(2):
            sure = sure & sure[near].all(1)
        certain[used] = sure
    back = np.empty(n, np.int64)
    back[order] = np.arange(n)
    kept = back[rows["_own"].to_numpy()] if cut else back
    known = certain[kept] & (most > 0)
    ends = np.concatenate([[0], np.cumsum(np.where(known, len(ks), 0))]).astype(np.int32)
    starts = pa.array(ends, mask=np.append(~known, False))
    factors = pa.ListArray.from_arrays(starts, lofs[kept[known]].ravel())
    if not cut:
        return rows.append_column("lofs", factors)
    out = rows.filter(rows["_own"]).drop_columns(["_own", "_before", "_after", "_stretch"])
    return out.append_column("lofs", factors).append_column("certain", pa.array(certain[kept]))


def lof_factors(points: DataFrame, keys: Sequence[str], ks: Sequence[int] = (1,), time_scale: float = 1.0,
                stretch_rows: int = _STRETCH_ROWS) -> DataFrame:
    """``points`` with ``lofs``: an array with the lof for each number of neighbours in ``ks``.

    ``points`` has ``keys``, ``ts_ms``, ``seq`` and ``value``.  A series of more than
    ``stretch_rows`` rows is cut into stretches, which tasks take with their neighbours.
    """
    keys, ks = list(keys), list(ks)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)

    def whole(series: DataFrame) -> DataFrame:
        return series.groupBy(*keys).applyInArrow(lambda rows: _score_stretch(rows, ks, time_scale), f"{fields}, lofs array<double>")

    hot = hot_keys(points, keys, stretch_rows)
    if hot.isEmpty():
        return whole(points)
    long_ = hot.select(*keys)
    short = whole(points.join(F.broadcast(long_), keys, "left_anti"))
    # Cutting looks at the long series several times, so they are picked out of the points once.
    points = points.join(F.broadcast(long_), keys).select(*points.columns).checkpoint(eager=True)
    ends = block_ends(points, keys, "ts_ms", hot.withColumn("_parts", F.col("_parts") * _STRETCH_BLOCKS)).checkpoint(eager=True)
    # Blocks at a stretch's edges also go to the stretch beside it.
    blk, place, last = F.col("_blk"), F.col("_blk") % _STRETCH_BLOCKS, F.size("_ends")
    home = F.floor(blk / _STRETCH_BLOCKS)
    takers = F.array(home, F.when((place == 0) & (blk > 0), home - 1), F.when((place == _STRETCH_BLOCKS - 1) & (blk < last), home + 1))
    first = F.col("_stretch") * _STRETCH_BLOCKS
    cut = points.join(F.broadcast(ends), keys).withColumn("_blk", block_of("ts_ms")).withColumn(
        "_stretch", F.explode(F.array_compact(takers)))
    cut = cut.select(*points.columns, "_stretch", (F.col("_stretch") == home).alias("_own"), (first > 1).alias("_before"),
                     (first + _STRETCH_BLOCKS < last).alias("_after"))
    # A stretch is much work for its bytes, so small partitions stay apart.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = cut.repartition(tasks, *keys, "_stretch").groupBy(*keys, "_stretch").applyInArrow(
        lambda rows: _score_stretch(rows, ks, time_scale), f"{fields}, lofs array<double>, certain boolean").checkpoint(eager=True)
    open_ = scored.filter(~F.col("certain")).select(*keys).distinct().checkpoint(eager=True)
    if open_.isEmpty():
        return short.unionByName(scored.drop("certain"))
    settled = scored.join(F.broadcast(open_), keys, "left_anti").drop("certain")
    searched = _factors_by_rank(points.join(F.broadcast(open_), keys), keys, ks, time_scale)
    return short.unionByName(settled).unionByName(searched)


def valid_points(readings: DataFrame) -> DataFrame:
    """Valid rows (value neither null nor NaN) as points of a series."""
    return readings.filter(is_valid("value")).select("seq", "sensor_id", "ts_ms", "value")


def hourly_points(readings: DataFrame) -> DataFrame:
    """Valid rows with ``ws_ms``, the start of their UTC hour."""
    return valid_points(readings).withColumn("ws_ms", hour_start_ms("ts_ms"))


def ranked_valid(readings: DataFrame) -> DataFrame:
    """Valid rows (value neither null nor NaN) with ``rk``, their 1-based
    position in the sensor's ``(ts_ms, seq)`` order, and ``ws_ms``, the
    start of their UTC hour."""
    return with_row_number(valid_points(readings), ["sensor_id"], ["ts_ms", "seq"], "rk").withColumn(
        "ws_ms", hour_start_ms("ts_ms"))


def is_outlier(lof: Column) -> Column:
    """Whether a factor marks an outlier; a lone point is none."""
    return F.coalesce(lof > LOF_CUTOFF, F.lit(False))


def series_lof(readings: DataFrame, time_scale: float = 1.0, neighbours: int = 1) -> DataFrame:
    """Whole-series LOF of every valid reading: ``seq, sensor_id, ts_ms,
    value, lof, is_outlier``."""
    out = lof_factors(valid_points(readings), ["sensor_id"], [neighbours], time_scale)
    out = out.withColumn("lof", F.col("lofs")[0])
    return out.select("seq", "sensor_id", "ts_ms", "value", "lof", is_outlier(F.col("lof")).alias("is_outlier"))


def outliers_by_neighbours(readings: DataFrame, most: int = 5) -> DataFrame:
    """``sensor_id, k, n_out, n_in`` for 1 to ``most`` neighbours, from one search for the largest."""
    ks = range(1, most + 1)
    scored = lof_factors(valid_points(readings), ["sensor_id"], ks)
    flag = [is_outlier(F.col("lofs")[k - 1]) for k in ks]
    counts = scored.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(f).alias(f"o{k}") for k, f in zip(ks, flag)))
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"o{k}").alias("n_out")) for k in ks))).alias("s")
    return counts.select("sensor_id", "n", each).select("sensor_id", "s.k", "s.n_out", (F.col("n") - F.col("s.n_out")).alias("n_in"))


def hourly_windows(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Non-empty hourly windows per sensor: ``n``, first and last rank
    ``a``/``b``, position ``idx`` and the sensor's ``E``.

    Ranks follow from the numbers of rows.  The table is stored once, since
    the walks over it look at it several times.
    """
    w = rows.groupBy("sensor_id", "ws_ms").agg(F.count(F.lit(1)).alias("n"))
    w = w.join(expected.select("sensor_id", "E"), "sensor_id", "left")
    order = Window.partitionBy("sensor_id").orderBy("ws_ms")
    w = w.withColumn("b", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    store.shared_dir(rows.sparkSession)
    return w.select("sensor_id", "ws_ms", "n", (F.col("b") - F.col("n") + 1).alias("a"), "b", "E",
                    F.row_number().over(order).cast("long").alias("idx")).checkpoint(eager=True)


def locate(windows: DataFrame, start_pos: str, queries: DataFrame, pos: str) -> DataFrame:
    """For each query row, the window with the largest ``start_pos`` not
    after its ``pos`` (``j_idx``).  A merge of both, ordered by position,
    per sensor; only window-level rows are involved."""
    ev = windows.select("sensor_id", F.col(start_pos).alias("_pos"), F.lit(0).alias("_kind"),
                        F.col("idx").alias("_j"), F.lit(None).cast("long").alias("_q"))
    qs = queries.select("sensor_id", F.col(pos).alias("_pos"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("long").alias("_j"), F.col("idx").alias("_q"))
    w = (Window.partitionBy("sensor_id").orderBy("_pos", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = ev.unionByName(qs).withColumn("j_idx", F.last("_j", ignorenulls=True).over(w))
    return both.filter("_kind = 1").select("sensor_id", F.col("_q").alias("idx"), "j_idx")


def warmup_context(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sensor and non-empty window, the history the windowed detector
    fits on.

    Walking windows in time order with history length ``h`` (from 0), a
    window of ``n`` rows is a warm-up window when ``h + n < E``; it is then
    appended to the history first (so the fit sees it twice) and ``h``
    grows by ``n``.  The fit list is the last ``h`` entries of the tape of
    earlier windows (warm-up windows written twice) followed by the window.
    The sequential walk runs over each sensor's array of window sizes (one
    entry per hour, JVM-side); rows are never gathered.

    Returns ``sensor_id, ws_ms, idx, n, a, b, E, h, warmup, lo, dlo``:
    the fit list covers ranks ``lo..b``; rows of warm-up windows with rank
    at least ``dlo`` appear in it twice.
    """
    w = hourly_windows(rows, expected)
    walk = w.groupBy("sensor_id", "E").agg(
        F.array_sort(F.collect_list(F.struct("ws_ms", "n"))).alias("_ws"))
    # h stays below E and every warm-up window adds at least one row to it,
    # so fewer than E windows are warm-up windows: the walk keeps only
    # those, and a step that is not one leaves the state as it is.
    init = F.struct(F.lit(0).cast("long").alias("h"),
                    F.array().cast("array<bigint>").alias("warm"))

    def step(acc, x):
        warm = acc["h"] + x["n"] < F.col("E")
        return F.struct(F.when(warm, acc["h"] + x["n"]).otherwise(acc["h"]).alias("h"),
                        F.when(warm, F.concat(acc["warm"], F.array(x["ws_ms"])))
                        .otherwise(acc["warm"]).alias("warm"))

    warm_ws = walk.select("sensor_id", F.explode(F.aggregate("_ws", init, step)["warm"])
                          .alias("ws_ms")).withColumn("warmup", F.lit(True))
    w = w.join(warm_ws, ["sensor_id", "ws_ms"], "left").withColumn(
        "warmup", F.when(F.col("E").isNotNull(), F.coalesce(F.col("warmup"), F.lit(False))))
    # h after a window: the rows of all warm-up windows up to and including it.
    upto = Window.partitionBy("sensor_id").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, 0)
    w = w.withColumn("h", F.coalesce(F.sum(F.when(F.col("warmup"), F.col("n"))).over(upto),
                                     F.lit(0)).cast("long"))
    before = Window.partitionBy("sensor_id").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, -1)
    tape_len = F.when(F.col("warmup"), 2 * F.col("n")).otherwise(F.col("n"))
    w = w.withColumn("P", F.coalesce(F.sum(tape_len).over(before), F.lit(0)).cast("long"))
    # The fit list starts at tape position P + len - (h + n), which is
    # P - (h before the window's own warm-up step).
    pre_h = F.when(F.col("warmup"), F.col("h") - F.col("n")).otherwise(F.col("h"))
    w = w.withColumn("S", F.col("P") - pre_h)
    loc = locate(w, "P", w, "S")
    j = w.select("sensor_id", F.col("idx").alias("j_idx"), F.col("P").alias("jP"),
                 F.col("a").alias("ja"), F.col("b").alias("jb"), F.col("n").alias("jn"),
                 F.col("warmup").alias("jwarm"))
    w = w.join(loc, ["sensor_id", "idx"]).join(j, ["sensor_id", "j_idx"])
    off = F.col("S") - F.col("jP")
    first_copy = F.col("jwarm") & (off < F.col("jn"))
    lo = (F.when(first_copy, F.col("ja"))
          .when(F.col("jwarm"), F.col("ja") + off - F.col("jn"))
          .otherwise(F.col("ja") + off))
    dlo = F.when(first_copy, F.col("ja") + off).otherwise(F.col("jb") + 1)
    return w.select("sensor_id", "ws_ms", "idx", "n", "a", "b", "E", "h", "warmup",
                    lo.cast("long").alias("lo"), dlo.cast("long").alias("dlo"), "j_idx")


def trailing_context(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sensor and non-empty window, a fit list of the up to ``E`` valid
    rows just before the window followed by the window: ranks ``lo..b``,
    no repeated entries."""
    w = hourly_windows(rows, expected)
    w = w.withColumn("lo", F.greatest(F.col("a") - F.col("E"), F.lit(1)).cast("long"))
    loc = locate(w, "a", w, "lo")
    return (w.join(loc, ["sensor_id", "idx"])
            .withColumn("warmup", F.lit(False)).withColumn("dlo", F.col("b") + 1)
            .select("sensor_id", "ws_ms", "idx", "n", "a", "b", "E", "warmup", "lo", "dlo",
                    "j_idx"))


def per_chunk(rows: DataFrame, context: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              columns: Sequence[str] = (), once: Sequence[str] = ()) -> DataFrame:
    """``function`` of every chunk of consecutive windows with the earlier windows that its histories reach back to.

    ``rows`` has ``seq, sensor_id, ts_ms, value, ws_ms``.  ``context`` lists a sensor's
    windows: position ``idx``, rows ``n``, rank ``a`` of the first one, the first window
    ``j_idx`` of its history, and ``columns`` to add to its rows; those in ``once`` are
    the same in all windows and given in the first one of a chunk's own.  The function gets rows in order with
    rank ``rk``, chunk ``used_by`` and whether they are its ``own``.  A chunk holds up to about
    ``_CHUNK_ROWS`` rows of its own, fewer where windows are short, so a row is copied
    only near the edges of chunks, and moves once.
    """
    before = Window.partitionBy("sensor_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    context = context.withColumn("chunk", F.floor(
        F.coalesce(F.sum(F.col("n") + _WINDOW_ROWS).over(before), F.lit(0)) / _CHUNK_ROWS)).checkpoint(eager=True)
    reach = context.groupBy("sensor_id", "chunk").agg(
        F.min("j_idx").alias("_a"), F.max("idx").alias("_b"), F.min("idx").alias("_own"))
    reach = reach.select("sensor_id", "_own", F.col("chunk").alias("used_by"), F.explode(F.sequence("_a", "_b")).alias("idx"))
    first = F.col("idx") == F.col("_own")
    windows = context.join(reach, ["sensor_id", "idx"]).select(
        "sensor_id", "used_by", "ws_ms", F.col("a").alias("_rank"), (F.col("used_by") == F.col("chunk")).alias("own"),
        *columns, *(F.when(first, F.col(c)).alias(c) for c in once)).checkpoint(eager=True)
    # The hours that a chunk takes of a day; a row looks only at the chunks of its own day.
    day = F.floor(F.col("ws_ms") / DAY_MS).alias("_day")
    chunks = windows.groupBy("sensor_id", day, "used_by").agg(F.min("ws_ms").alias("_lo"), F.max("ws_ms").alias("_hi"))
    dealt = join_small(rows.select("seq", "sensor_id", "ts_ms", "value", "ws_ms", day), chunks, ["sensor_id", "_day"]).filter(
        F.col("ws_ms").between(F.col("_lo"), F.col("_hi"))).drop("_day", "_lo", "_hi")

    def apply(rows: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        windows = windows.sort_values("hour", ignore_index=True)
        rows = rows.sort_values(["ts_ms", "seq"], ignore_index=True)
        at = np.searchsorted(windows["hour"].to_numpy(), rows["ws_ms"].to_numpy())
        rows["rk"] = int(windows["_rank"].iat[0]) + np.arange(len(rows))
        for name in ("own", *columns, *once):
            rows[name] = windows[name].to_numpy()[at]
        return function(rows)

    # The work grows with windows more than with bytes, so small partitions stay apart.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    facts = windows.select(F.col("sensor_id").alias("sensor"), F.col("used_by").alias("chunk"), F.col("ws_ms").alias("hour"),
                           *(F.col(c).alias(c) for c in ("_rank", "own", *columns, *once)))
    dealt = dealt.repartition(tasks, "sensor_id", "used_by").groupBy("sensor_id", "used_by")
    facts = facts.repartition(tasks, "sensor", "chunk").groupBy("sensor", "chunk")
    return dealt.cogroup(facts).applyInPandas(apply, schema)


def list_lof(ts: np.ndarray, value: np.ndarray, neighbours: int = 1, time_scale: float = 1.0) -> np.ndarray:
    """LOF of every entry of one list in time order; not a number for a lone entry."""
    k = min(neighbours, len(ts) - 1)
    if k < 1:
        return np.full(len(ts), np.nan)
    near, dist, _ = _nearest(ts, value, k, time_scale)
    return _factors(near, dist)


def lists_lof(ts: np.ndarray, value: np.ndarray, sizes: np.ndarray, neighbours: int = 1, time_scale: float = 1.0) -> np.ndarray:
    """:func:`list_lof` of many lists of the given ``sizes`` that stand one after another."""
    ends = np.cumsum(sizes)
    lof, alone = np.full(len(ts), np.nan), sizes <= neighbours
    since = ts - np.repeat(ts[ends - sizes], sizes)
    with np.errstate(all="ignore"):
        # Lists are moved so far apart in time that all others in a list are nearer than the next list.
        apart = 2.0 * (since.max() + (value.max() - value.min()) / time_scale) + 2
    if apart * len(sizes) < 2 ** 53:
        moved = since + np.repeat(np.arange(len(sizes)) * int(apart), sizes)
        near, dist, certain = _nearest(moved, value, neighbours, time_scale, by_time=True)
        lof = _factors(near, dist)
        alone |= ~np.logical_and.reduceat(certain, ends - sizes)
    else:
        alone[:] = True
    for i in np.flatnonzero(alone):
        some = slice(ends[i] - sizes[i], ends[i])
        lof[some] = list_lof(ts[some], value[some], neighbours, time_scale)
    return lof


def windowed_lof(rows: DataFrame, context: DataFrame, time_scale: float = 1.0, neighbours: int = 1) -> DataFrame:
    """LOF of every valid row against its own window's fit list.

    ``context`` says which rows a window's list holds, and which of them twice.
    """
    def label(rows: pd.DataFrame) -> pd.DataFrame:
        rank, ts, value, own = (rows[c].to_numpy() for c in ("rk", "ts_ms", "value", "own"))
        warm, lof = rows["warmup"].to_numpy(bool), np.full(len(rows), np.nan)
        first = np.flatnonzero(~rows.duplicated("ws_ms").to_numpy())
        end = np.append(first[1:], len(rows))[own[first]]
        first = first[own[first]]
        start, twice = np.searchsorted(rank, rows["lo"].to_numpy()[first]), rows["dlo"].to_numpy()[first]
        total = np.cumsum(end - start)
        for some in np.split(np.arange(len(first)), np.flatnonzero(np.diff(total // _LISTED_ROWS)) + 1):
            window = np.repeat(some, (end - start)[some])
            fitted = np.concatenate([np.arange(start[i], end[i]) for i in some])
            copies = 1 + (warm[fitted] & (rank[fitted] >= twice[window]))
            window, fitted = np.repeat(window, copies), np.repeat(fitted, copies)
            own_rows = fitted >= first[window]
            lof[fitted[own_rows]] = lists_lof(
                ts[fitted], value[fitted], np.bincount(window - some[0]), neighbours, time_scale)[own_rows]
        rows["lof"] = lof
        return rows.loc[rows["own"], ["seq", "sensor_id", "ts_ms", "value", "ws_ms", "lof"]]

    scored = per_chunk(rows, context, label, "seq long, sensor_id string, ts_ms long, value double, ws_ms long, lof double",
                       ["lo", "dlo", "warmup"])
    lof = F.when(~F.isnan("lof"), F.col("lof"))
    return scored.withColumn("lof", lof).withColumn("is_outlier", is_outlier(F.col("lof")))
