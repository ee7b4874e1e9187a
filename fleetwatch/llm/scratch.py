"""Intermediate tables of one run, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers that may be sent to all executors (about 16 MB).
FEW_ROWS = 1_000_000


def sent_if_few(table: DataFrame) -> DataFrame:
    """``table``, a written one of narrow rows, to be broadcast if it is small enough.

    A larger one is left to a shuffle join, which Spark can split where a key is hot.
    """
    return F.broadcast(table) if table.count() <= FEW_ROWS else table


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand whole texts to Python in batches of ``rows`` at most, to bound the workers' memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= rows:
        spark.conf.set(name, rows)


class Scratch:
    """Writes DataFrames as Parquet below ``spark.checkpoint.dir``.

    Reading a written table cuts its lineage, survives lost executors and lets
    Spark split skewed joins on it.  Each object has a folder of its own and
    removes only what it has written there.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._made: dict[int, tuple[str, DataFrame]] = {}
        self._count = 0

    def new_folder(self, name: str) -> str:
        """A path for files that the caller writes."""
        self._count += 1
        return f"{self.folder}/{self._count}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.new_folder(name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = path, table
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`keep` has written and nothing reads any more."""
        context = self.spark.sparkContext
        for table in tables:
            path, _ = self._made.pop(id(table))
            place = context._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
