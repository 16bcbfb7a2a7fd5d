"""Writing tables: CSV with a header, election-partitioned Parquet, stored rollups.

``materialize_if_absent`` never leaves a partial copy: it writes into a fresh
staging folder and renames it into place with one file-system rename, and a
copy only counts once Spark's ``_SUCCESS`` marker is present.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.session import run_token
from urna.sources.csv import DIALECT


def write_table_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as CSV files with a header row."""
    df.write.mode("overwrite").options(**DIALECT, header=True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path``; partitions of an earlier table don't stay."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], distinct: bool = True) -> str:
    """One folder per value of ``by`` (an election), exact duplicate rows removed."""
    out = df.distinct() if distinct else df
    return write_parquet(out.hint("rebalance", *[F.col(c) for c in by]), path, by)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the files at ``path`` as they are now: it changes when one is added, removed or rewritten.

    Only the file listing is read, as for any scan of the folder.
    """
    fs, root = _fs(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}\n{f.getLen()}\n{f.getModificationTime()}\n")
    return hashlib.sha256("".join(sorted(found)).encode()).hexdigest()[:16]


def materialize_if_absent(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Serve a stored rollup, computing and storing it first only when it is absent.

    The rollup is written to ``<path>.staging-<token>`` and renamed to
    ``path`` in one step, so an interrupted run leaves no partial copy at
    ``path``; a rename that loses a race to another run keeps the winner's copy.
    Put the ``input_version`` of what the rollup is built from into ``path``, so that new data gives a new one.
    """
    rollup = build()
    if not is_complete(spark, path):
        staging = f"{path.rstrip('/')}.staging-{run_token()}"
        write_parquet(rollup, staging, partition_by)
        fs, dst = _fs(spark, path)
        _, src = _fs(spark, staging)
        if not fs.exists(dst):
            parent = dst.getParent()
            if parent is not None and not fs.exists(parent):
                fs.mkdirs(parent)
            fs.rename(src, dst)
    return spark.read.schema(rollup.schema).parquet(path)
