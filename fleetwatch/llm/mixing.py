"""Mixing sources to target weights, cut at each source's exact budget.

Every document gets a random key from its id.  Within a source, ranges of keys
are the blocks of a distributed prefix sum of sizes: sums run inside blocks,
block totals are summed in order, and the documents below the budget are in.
A budget above the source's size repeats the source for whole epochs first.
All of it is DataFrame work, and a source of any share is spread over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.scratch import Scratch, sent_if_few
from fleetwatch.sources.tables import table

#: Documents in a block of the prefix sums, about.
_BLOCK = 50_000
#: A source is repeated this often at most.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words of a text between white space (tab to carriage return, and space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the share of each source in the sum of all sizes.

    Sources in the order of their names, null last, weigh ``weights`` in turn.
    No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  In the order of cap / weight the capped sources come
    first, and the level that the rest reaches is the highest that any number
    of capped sources would give.  There is one row per source, so single
    windows over them stay small.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(most))
    placed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))) \
        .withColumn("cap", cap)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (placed.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), most: float = MOST_EPOCHS,
        seed: int = 0) -> DataFrame:
    """Say how much of each of ``docs`` (``doc_id, source, text``) the mix takes.

    Returns ``doc_id, size, source, source_size, target, before, taken``.
    ``taken`` sums to the target of each source, rounded down: whole epochs,
    then documents in random order, the last one in part.  ``before`` is the
    size of those ahead of it in that order.  The order depends on the seed
    and the ids only, so reruns agree; rows with equal ids take their turn by
    size, and equal rows are interchangeable.  Documents without words have
    size 0 and take 0, a null source is a source of its own, and other columns
    are ignored.  An empty table gives an empty mix.
    """
    docs = docs.select("doc_id", "source", size.cast("long").alias("size"),
                       _key(seed).alias("key"))
    docs = Scratch(docs.sparkSession, "mix").keep(docs, "sizes")  # one pass over the texts
    blocks = 1 + docs.count() // _BLOCK
    docs = docs.withColumn("block", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * blocks).cast("int"))
    totals = docs.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, most)
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("ahead", F.coalesce(F.sum("block_size").over(ahead), F.lit(0))).drop("block_size") \
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s") \
        .withColumnsRenamed({"source": "s", "block": "b"})
    within = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.expr("if(source_size = 0, 0, cast(floor(target) as long) div source_size)")
    rest = F.expr("cast(floor(target) as long)") - epochs * F.col("source_size")
    return (docs.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
            .withColumn("before", F.col("ahead") + F.col("inside"))
            .withColumn("taken", epochs * F.col("size")
                        + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
            .select("doc_id", "size", "source", "source_size", "target", "before", "taken"))


def draw(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), most: float = MOST_EPOCHS,
         seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them.

    Documents stay whole: the last one of a source is in if at least half of
    it fits.  As :func:`mix` orders each source by key, one key per source
    says where it ends, and the texts themselves are not shuffled.
    """
    scratch = Scratch(docs.sparkSession, "draw")
    epochs = F.expr("if(source_size = 0, 0, cast(floor(target) as long) div source_size)")
    rest = F.floor("target") - epochs * F.col("source_size")
    ends = mix(docs, size, weights, most, seed).groupBy("source").agg(
        F.first(epochs).cast("int").alias("epochs"),
        F.min(F.when(F.col("before") + F.col("size") / 2 > rest, _key(seed))).alias("end"))
    ends = scratch.keep(ends.select(F.struct("source", "epochs", "end").alias("mix_end")), "ends")
    joined = docs.join(sent_if_few(ends), F.col("source").eqNullSafe(F.col("mix_end.source")))
    once_more = F.coalesce(_key(seed) < F.col("mix_end.end"), F.lit(True)).cast("int")
    copies = F.least(F.col("mix_end.epochs") + once_more, F.ceil(F.lit(most)).cast("int"))
    names = [docs[c] for c in docs.columns]
    return joined.where(copies > 0).select(*names, F.explode(F.array_repeat(F.lit(0), copies)).alias("mix_copy")).drop("mix_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of all sources takes from each document."""
    return mix(table(spark, data_dir, "documents"), word_count(F.col("text"))) \
        .select("doc_id", "size", "source_size", "target", "taken", "source")
