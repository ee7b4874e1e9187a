"""Ordered per-sensor work that never puts a whole sensor into one task.

A sensor's rows are cut into consecutive *blocks* of its ordering column,
sized so that a block holds about ``block_rows`` rows.  Window functions
run inside blocks only; the few rows at block edges are stitched together
through small per-block tables.  A sensor that holds a third of all rows is
thus spread over many tasks, while ordinary sensors form a single block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.joins import hot_keys, join_small

# Rows per block: one task sorts at most about this many rows of a sensor.
DEFAULT_BLOCK_ROWS = 2_000_000
# Blocks of one key at most.
_CUTS = 1000


def assign_blocks(df: DataFrame, keys: Sequence[str], order_col: str,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_blk``, a block number monotone in ``order_col`` within each key.

    Only keys with more than ``block_rows`` rows have several blocks.  They end at
    quantiles of ``order_col``, so blocks hold similar numbers of rows however
    the values lie; rows with one value share a block.
    """
    keys = list(keys)
    hot = hot_keys(df, keys, block_rows)
    if hot.isEmpty():
        return df.withColumn("_blk", F.lit(0).cast("long"))
    out = join_small(df, block_ends(df, keys, order_col, hot), keys, "left")
    return out.withColumn("_blk", block_of(order_col)).drop("_ends")


def block_ends(df: DataFrame, keys: Sequence[str], order_col: str, hot: DataFrame) -> DataFrame:
    """``keys, _ends``: the last ``order_col`` of each block but the last, ascending, of the keys in ``hot``.

    ``hot`` says how many blocks (``_parts``) each of its keys gets.
    """
    shares = [i / _CUTS for i in range(1, _CUTS)]
    cuts = (df.select(*keys, order_col).join(F.broadcast(hot), keys).groupBy(*keys, "_parts")
            .agg(F.percentile_approx(order_col, shares, 10 * _CUTS).alias("_q")))
    # Every so many quantiles, one that ends a block.
    parts = F.least("_parts", F.lit(_CUTS))
    ends = F.transform(F.sequence(F.lit(1), parts - 1), lambda i: F.element_at(
        "_q", F.greatest(F.lit(1), F.floor(i * _CUTS / parts).cast("int"))))
    return cuts.select(*keys, F.array_distinct(ends).alias("_ends"))


def block_of(order_col: str) -> Column:
    """Number of ``_ends`` before the row, by binary search: a long series has as many blocks as it has rows to look them up."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(_CUTS.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.try_element_at("_ends", at + step) < F.col(order_col), at + step).otherwise(at)).cast("long")


def _order(order_cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def with_row_number(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                    name: str = "rn", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: 1-based position of the row within its key in
    ``order_cols`` order (rows that tie completely are interchangeable)."""
    keys = list(keys)
    b = assign_blocks(df, keys, order_cols[0], block_rows)
    sizes = b.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bsz"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_blk",
                           F.coalesce(F.sum("_bsz").over(before), F.lit(0)).cast("long").alias("_boff"))
    w = Window.partitionBy(*keys, "_blk").orderBy(*_order(order_cols))
    return (b.join(offsets, [*keys, "_blk"])
            .withColumn(name, (F.row_number().over(w) + F.col("_boff")).cast("long"))
            .drop("_blk", "_boff"))


def with_neighbours(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                    fields: Sequence[str], before: int = 1, after: int = 0,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_prev`` (up to ``before`` preceding rows, nearest last) and
    ``_next`` (up to ``after`` following rows, nearest first) within each
    key, as arrays of ``struct(fields)``.

    Exact across block edges: each block borrows the tails of the blocks
    before it and the heads of the blocks after it.
    """
    keys = list(keys)
    b = assign_blocks(df, keys, order_cols[0], block_rows)
    order = _order(order_cols)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    whole = Window.partitionBy(*keys, "_blk")
    entry = F.struct(*[F.col(f) for f in fields])
    # Sort key of an entry inside its block, carried to order edge rows.
    b = b.withColumn("_lrn", F.row_number().over(w)).withColumn("_bsz", F.count(F.lit(1)).over(whole))
    if before:
        b = b.withColumn("_lprev", F.collect_list(entry).over(w.rowsBetween(-before, -1)))
    if after:
        b = b.withColumn("_lnext", F.collect_list(entry).over(w.rowsBetween(1, after)))
    edge = b.filter((F.col("_lrn") <= after) | (F.col("_lrn") > F.col("_bsz") - before))
    ranked = F.struct(F.col("_lrn").alias("r"), entry.alias("e"))
    edges = edge.groupBy(*keys, "_blk").agg(
        F.array_sort(F.collect_list(F.when(F.col("_lrn") > F.col("_bsz") - before, ranked)))
        .alias("_tail"),
        F.array_sort(F.collect_list(F.when(F.col("_lrn") <= after, ranked))).alias("_head"))
    bw = Window.partitionBy(*keys).orderBy("_blk")
    ctx_cols = [*keys, "_blk"]
    if before:
        prev_ctx = F.flatten(F.collect_list(F.transform("_tail", lambda x: x["e"]))
                             .over(bw.rowsBetween(-before, -1)))
        edges = edges.withColumn("_cprev", prev_ctx)
        ctx_cols.append("_cprev")
    if after:
        next_ctx = F.flatten(F.collect_list(F.transform("_head", lambda x: x["e"]))
                             .over(bw.rowsBetween(1, after)))
        edges = edges.withColumn("_cnext", next_ctx)
        ctx_cols.append("_cnext")
    out = b.join(edges.select(*ctx_cols), [*keys, "_blk"], "left")
    if before:
        merged = F.concat(F.coalesce(F.col("_cprev"), F.array()), F.col("_lprev"))
        out = out.withColumn(
            "_prev", F.slice(merged, F.greatest(F.size(merged) - before + 1, F.lit(1)), before))
    if after:
        merged = F.concat(F.col("_lnext"), F.coalesce(F.col("_cnext"), F.array()))
        out = out.withColumn("_next", F.slice(merged, 1, after))
    return out.drop("_blk", "_lrn", "_bsz", "_lprev", "_lnext", "_cprev", "_cnext")


def with_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  fields: Sequence[str], prefix: str = "prev_",
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``prev_<field>`` columns: the previous row's fields within the key
    (null on a key's first row)."""
    out = with_neighbours(df, keys, order_cols, fields, before=1, after=0, block_rows=block_rows)
    last = F.element_at(F.col("_prev"), -1)
    out = out.select("*", *[F.when(F.size("_prev") > 0, last[f]).alias(prefix + f) for f in fields])
    return out.drop("_prev")


def with_running_max_before(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                            name: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the largest ``value_col`` over the key's rows whose
    ``order_col`` is strictly smaller (null when there is none).

    ``order_col`` must be integral.  Exact across blocks through a prefix
    maximum over the per-block maxima.
    """
    keys = list(keys)
    b = assign_blocks(df, keys, order_col, block_rows)
    bmax = b.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    bw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    bmax = bmax.select(*keys, "_blk", F.max("_bmax").over(bw).alias("_pmax"))
    w = (Window.partitionBy(*keys, "_blk").orderBy(F.col(order_col))
         .rangeBetween(Window.unboundedPreceding, -1))
    local = F.max(value_col).over(w)
    both = F.greatest(local, F.col("_pmax"))  # greatest skips nulls
    return (b.join(bmax, [*keys, "_blk"], "left").withColumn(name, both)
            .drop("_blk", "_pmax"))
