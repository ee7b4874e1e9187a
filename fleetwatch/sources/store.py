"""Where jobs keep what they write, and reuse of stored results.

Outputs live below the shared folder that the session names in
``spark.checkpoint.dir`` (every executor must reach it).  A run writes into
its own fresh folder, so it never deletes anything it did not make.

Stored results are keyed by the identity of their input files and all
parameters.  A result is written to a private staging folder first and then
renamed into place, so a reader sees either nothing or a complete result
(Spark's ``_SUCCESS`` marker is checked as well).
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``)."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    else:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetwatch/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if there is no such folder."""
    fs, p = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a complete folder its final name, so that readers see all of it or nothing."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if not fs.rename(_fs(spark, source)[1], p):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that the caller has written in the same run."""
    for folder in folders:
        fs, p = _fs(spark, folder)
        fs.delete(p, True)


def input_identity(spark: SparkSession, df: DataFrame) -> list:
    """``(path, size, modification time)`` of every file behind ``df``:
    a changed or replaced input file gives a different identity.

    Statuses come from one listing per folder rather than one call per
    file, so a table of many thousands of files costs a few listings.
    """
    folders: dict[str, list] = {}
    for f in set(df.inputFiles()):
        fs, p = _fs(spark, f)
        q = fs.makeQualified(p)
        folders.setdefault(q.getParent().toString(), []).append((f, q.toString()))
    out = []
    for folder in sorted(folders):
        fs, p = _fs(spark, folder)
        listed = {st.getPath().toString(): st for st in fs.listStatus(p)}
        for f, qualified in folders[folder]:
            st = listed.get(qualified) or fs.getFileStatus(_fs(spark, f)[1])
            out.append([f, int(st.getLen()), int(st.getModificationTime())])
    return sorted(out)


def result_key(name: str, identity, params: dict) -> str:
    blob = json.dumps({"name": name, "input": identity, "params": params}, sort_keys=True,
                      default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:32]


def load_or_compute(spark: SparkSession, name: str, key: str,
                    compute: Callable[[], DataFrame]) -> DataFrame:
    """The stored result under ``key`` if it is complete, otherwise
    ``compute()`` written atomically under ``key`` and read back."""
    final = f"{shared_dir(spark)}/fleetwatch/store/{name}/{key}"
    if exists(spark, f"{final}/_SUCCESS"):
        return spark.read.parquet(final)
    staging = f"{shared_dir(spark)}/fleetwatch/store/{name}/.staging-{uuid.uuid4().hex}"
    compute().write.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    # A concurrent run may have stored the same result first; either copy is
    # complete, so the loser simply reads the winner's.
    fs.rename(src, dst)
    return spark.read.parquet(final)
